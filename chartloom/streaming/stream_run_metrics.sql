SELECT run_name, epoch_no, split_name, tp, fp, tn, fn, f1, brier
FROM $classification_metrics JOIN $probability_scores USING (run_name, epoch_no, split_name)
