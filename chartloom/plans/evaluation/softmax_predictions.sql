SELECT prediction_id, run_name, y_true, probabilities, predicted, loss FROM $multiclass_predictions
