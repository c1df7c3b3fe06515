SELECT id, phase, eta_model, model_error FROM scored
