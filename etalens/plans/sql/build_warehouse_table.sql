SELECT * FROM built
