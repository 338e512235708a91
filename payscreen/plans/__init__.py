"""Jobs over a data folder: the shared pipeline, batch jobs, scoring, retraining, storage."""
