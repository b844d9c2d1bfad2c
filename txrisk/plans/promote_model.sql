SELECT model_name, version, stage FROM model_registry
