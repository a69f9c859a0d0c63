"""Models trained on bar data. Feature preparation and fitting run in Spark on all rows, without sampling."""
