"""Jobs: the model graph and the runnable jobs over a folder of raw tables."""
