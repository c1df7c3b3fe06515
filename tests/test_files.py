"""The order export read from CSV text as other programs write it."""

from etalens.schemas import RAW_COLUMNS, RAW_SCHEMA
from etalens.sources import files


def test_fields_keep_their_text_and_missing_values_are_null(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    start, times = '1,2015-02-02 12:00:00,"2015-02-02 12:40:00",', "2015-02-02 12:00:00"
    lines = [
        ",".join(RAW_COLUMNS),
        start + '7," crêpes, ""fine""\r\nand \\more ",3.0,2,"2000",2,500,1500,10.5,NaN,8,300,600.25',
        'NA,' + times + ',,7,"NA","NA",,"",2,-5,1500,"NA",1e3,0.1,300,',
        start + '7,"",1,2,2000,2,500,1500,10,5,8,300,null'.replace("null", ""),
    ]
    (folder / "a.csv").write_bytes(("\n".join(lines) + "\n").encode())
    (folder / "b.csv").write_bytes(("\n".join([lines[0], lines[3]])).encode())
    got = [tuple(r) for r in files.csv_scan(spark, str(folder), RAW_SCHEMA).collect()]
    last = (1, times, "2015-02-02 12:40:00", 7, None, 1, 2, 2000, 2, 500, 1500, 10.0, 5.0, 8.0, 300, None)
    assert sorted(got, key=str) == sorted([
        (1, times, "2015-02-02 12:40:00", 7, ' crêpes, "fine"\r\nand \\more ', 3, 2, 2000, 2, 500, 1500, 10.5, None, 8.0, 300, 600.25),
        (None, times, None, 7, None, None, None, None, 2, -5, 1500, None, 1000.0, 0.1, 300, None), last, last], key=str)


def test_each_number_is_parsed_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(RAW_COLUMNS) + "\n")
    read = files.csv_scan(spark, str(tmp_path), RAW_SCHEMA)
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    numbers = [f for f in RAW_SCHEMA.fields if f.dataType.typeName() != "string"]
    assert plan.count("as double)") == len(numbers) and read.count() == 0
