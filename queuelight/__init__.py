"""Contact-centre reporting on Spark: builds service and sales tables from overlapping raw exports."""
