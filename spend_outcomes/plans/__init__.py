"""Jobs and reports. Each query takes a SparkSession and the source data location."""
