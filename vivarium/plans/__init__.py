"""Named queries over a data folder (``queries``) and the runnable jobs (``jobs``)."""
