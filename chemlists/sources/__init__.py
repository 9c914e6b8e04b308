"""Document decoders.

Stored documents arrive one per row (an XML export, an API reply, a landed
file, a page). Each decoder runs on executors through ``mapInArrow``: Spark
partitions the documents, each task decodes its Arrow batches with the
standard library, and the records come back as typed columns. Everything
after decoding is built-in DataFrame work.
"""
