"""Study how municipal spending relates to exam results, on Apache Spark."""
