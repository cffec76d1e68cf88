"""The school-district panel jobs, each a function of ``(spark, folder)``."""
