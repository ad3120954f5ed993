"""End-to-end jobs and named reports composed from the operators.

Functions named after a job or report take ``(spark, root)``, where ``root`` is the folder
holding the landed input tables, and return a DataFrame.
"""
