"""Named queries and refresh jobs composed from the operators.

Every query takes ``(spark, root)``, where ``root`` is the folder holding the
input tables, and returns a DataFrame; refresh jobs also write their tables.
"""
