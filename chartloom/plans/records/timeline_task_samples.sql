SELECT * FROM $custom_task_samples
