"""Linear algebra routines that operators apply to batches of windows inside Spark tasks."""
