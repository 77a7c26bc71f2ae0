"""Load, clean and analyse taxi trips and their CO2 emissions with PySpark."""
