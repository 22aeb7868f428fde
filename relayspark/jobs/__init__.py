"""Named jobs.  Each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns its result as a DataFrame.  Jobs that persist
outputs write them under a fresh folder of the session's checkpoint folder
and return what they read back."""
