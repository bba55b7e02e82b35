"""Complete jobs. Each job function takes ``(spark, root)``, where ``root`` is the folder
holding the input tables, and returns the job's result as a lazy DataFrame. Jobs that store
results also have a ``run_*`` function taking input and output locations."""
