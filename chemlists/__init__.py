"""chemlists: a Spark engine for chemical-regulation lists.

Collected list documents (XML exports, API replies, CSV and workbook files,
HTML pages, PDF table rows, stored JSON envelopes) are decoded, normalised and
combined into record tables, then searched, summarised and exported, all as
DataFrame and Structured Streaming jobs.

Layout:

* ``functions`` - column expressions (cleaning, CAS numbers, dates, headers).
* ``operators`` - DataFrame -> DataFrame steps (search, summaries, grids).
* ``sources``   - document decoders that turn stored documents into records.
* ``sinks``     - JSON, CSV and workbook writers.
* ``plans``     - whole jobs over a folder of tables, one function per job.
* ``streaming`` - incremental, restartable versions of the ingest jobs.
"""

__version__ = "0.1.0"
