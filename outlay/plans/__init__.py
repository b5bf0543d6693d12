"""End-to-end jobs over a folder of tables, one function per query.

Each job takes ``(spark, folder)``, reads the tables it needs from the folder
and returns a DataFrame.  Jobs that publish tables write under the session's
shared checkpoint folder unless given a target.
"""
