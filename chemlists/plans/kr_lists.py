"""Korean list jobs: API replies first, else tables scraped from stored pages."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemlists.operators import discovery as disc
from chemlists.operators import responses as resp
from chemlists.operators.partitioning import small_side
from chemlists.operators.widen import widen_records
from chemlists.session import ensure_checkpoint_dir, job_dir
from chemlists.sinks.by_source import replace_sources
from chemlists.sources import api_replies as api
from chemlists.sources import html_pages as html
from chemlists.sources import workbooks as wb
from chemlists.sources import xml_exports as xe
from chemlists.sources.arrow import decode_documents
from chemlists.sources.csv_exports import table_lines
from chemlists.sources.decoded import decode_once
from chemlists.tables import read_documents, read_table, table_path

# Scraped rows are positioned after their table: table_no * TABLE_STRIDE + row_no.
TABLE_STRIDE = 1_000_000
# How PDF files, web pages and workbooks of the older binary format begin.
NO_TABLE_FILE = re.compile(rb"%PDF-|\xd0\xcf\x11\xe0|(?:\xef\xbb\xbf)?\s*<[!?a-zA-Z]")
FILE_ROWS = "reply_id long, source string, url string, fetched_at long, row_no int, fields map<string,string>"


def _responses(spark, tables_dir):
    return read_documents(spark, tables_dir, "api_responses")


def _pages(spark, tables_dir):
    return read_documents(spark, tables_dir, "web_pages")


def _sources(spark, tables_dir):
    return read_table(spark, tables_dir, "list_sources")


def first_usable_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resp.first_usable_response(api.usable_replies(_responses(spark, tables_dir)))


def api_payload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.payload_records(_responses(spark, tables_dir))


def xml_item_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.xml_item_records(_responses(spark, tables_dir))


def html_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html.html_table_rows(_pages(spark, tables_dir))


def html_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html.html_links(_pages(spark, tables_dir)).select(
        "page_id", "source", "source_url", "link_no", "href", "url", "title")


def data_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = html.page_tables(_pages(spark, tables_dir))
    return disc.data_tables(tables, _sources(spark, tables_dir)).select(
        "page_id", "source", "table_no", "headers", "th_texts", "n_rows")


def download_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = html.html_links(_pages(spark, tables_dir))
    return disc.download_links(links, _sources(spark, tables_dir)).select(
        "page_id", "source", "link_no", "href", "url", "title")


def union_list_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EU export records and API records as one bag, each with its origin."""
    eu = xe.xml_result_records(read_documents(spark, tables_dir, "xml_exports")).select(
        F.lit("xml").alias("origin"), F.col("doc_id").alias("origin_id"), "source", "position", "fields")
    kr = api.payload_records(_responses(spark, tables_dir)).select(
        F.lit("api").alias("origin"), F.col("response_id").alias("origin_id"), "source", "position", "fields")
    return eu.unionByName(kr)


def records_widen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API records as a wide table: one column per key, in first-seen order.

    The replies are decoded once and checkpointed to the shared folder; the
    key discovery and the wide projection both read that copy.
    """
    ensure_checkpoint_dir(spark)
    recs = api.payload_records(_responses(spark, tables_dir)).checkpoint(eager=True)
    return widen_records(recs, ["response_id", "run_id", "source", "position"], "fields",
                         ["response_id", "position"])


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_records(responses: DataFrame, pages: DataFrame, sources: DataFrame,
                work_dir: str | None = None):
    """Records of every collection run and the per-run outcome.

    A run with a usable API reply takes the records of its first usable reply
    only, even when that reply holds none; the other runs take the rows of
    the data tables on their pages. Pages of runs answered by the API are
    dropped before any HTML is parsed, and only the chosen replies are decoded.

    Returns ``(records, outcome, chosen)``; ``chosen`` has one row per run
    answered by the API. It is checkpointed to the shared folder: three
    joins read it, and recomputing it would parse every candidate body again.
    With ``work_dir``, decoded replies and pages are kept under it, so the records and the outcome share one parse
    of each, a lost executor costs no re-parse, and a later run decodes new content only.
    """
    def decoded(docs, key, own, content, decode, name):
        return decode(docs) if work_dir is None else decode_once(docs, key, own, content, decode, os.path.join(work_dir, name))

    body = F.concat(F.encode(api.reply_format(F.col("content_type")), "utf-8"), "body")
    ensure_checkpoint_dir(responses.sparkSession)
    usable = decoded(api.candidate_replies(responses), "response_id", ["run_id", "source", "endpoint", "priority"], body, api.usable_replies, "usable_replies")
    chosen = resp.first_usable_response(usable).checkpoint(eager=True)
    answered = small_side(chosen.select("run_id", "response_id"))
    picked = responses.join(answered, "response_id", "left_semi")
    api_rows = decoded(picked, "response_id", ["run_id", "source"], body, api.payload_records, "api_records").select(
        "run_id", "source", F.lit("api").alias("origin"), F.col("response_id").alias("origin_id"),
        F.col("position").cast("long").alias("position"), "fields")

    open_pages = pages.join(answered, "run_id", "left_anti")
    page_tables = decoded(open_pages, "page_id", ["run_id", "source"], F.col("html"), html.page_tables, "page_tables")
    tables = disc.data_tables(page_tables, sources)
    rows = tables.select("run_id", "page_id", "source", "table_no", "headers", "th_texts",
                         F.posexplode("rows").alias("_i", "cells"))
    web_rows = rows.select(
        "run_id", "source", F.lit("web_scraping").alias("origin"), F.col("page_id").alias("origin_id"),
        (F.col("table_no").cast("long") * TABLE_STRIDE + F.col("_i") + 1).alias("position"),
        disc.table_row_fields(F.col("headers"), F.col("th_texts"), F.col("cells")).alias("fields"))
    records = api_rows.unionByName(web_rows)

    runs = (responses.select("run_id", "source").unionByName(pages.select("run_id", "source"))
                     .groupBy("run_id").agg(F.min("source").alias("source")))
    api_counts = api_rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("_api_n"))
    web_counts = tables.groupBy("run_id").agg(F.sum("n_rows").alias("_web_n"))
    outcome = (runs.join(chosen.select("run_id", F.lit(True).alias("_api")), "run_id", "left")
                   .join(api_counts, "run_id", "left")
                   .join(web_counts, "run_id", "left")
                   .select("run_id", "source",
                           F.when(F.col("_api"), F.lit("api"))
                            .when(F.col("_web_n").isNotNull(), F.lit("web_scraping"))
                            .otherwise(F.lit("none")).alias("origin"),
                           F.when(F.col("_api"), F.coalesce("_api_n", F.lit(0)))
                            .otherwise(F.coalesce("_web_n", F.lit(0))).cast("long").alias("n_records")))
    return records, outcome, chosen


def kr_api_or_table_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Records of every run, from its first usable API reply or else its page tables, with a manifest per run."""
    out = output_dir or job_dir(spark, "kr_api_or_table_records",
                                *(table_path(tables_dir, t) for t in ("api_responses", "web_pages")))
    records, outcome, _ = run_records(_responses(spark, tables_dir), _pages(spark, tables_dir),
                                      _sources(spark, tables_dir), work_dir=os.path.join(out, "decoded"))
    run_manifest(outcome).write.mode("overwrite").json(os.path.join(out, "manifest"), ignoreNullFields=False)
    return records


def source_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcome, _ = run_records(_responses(spark, tables_dir), _pages(spark, tables_dir),
                                   _sources(spark, tables_dir))
    return outcome


def run_manifest(outcome: DataFrame) -> DataFrame:
    """Per run: origin and record count; a run with no records at all is an error."""
    return outcome.withColumn(
        "status", F.when(F.col("n_records") > 0, F.lit("ok")).otherwise(F.lit("error"))).withColumn(
        "error", F.when(F.col("n_records") == 0, F.lit("no records from API, pages or linked files")))


def decode_linked_file(reply_id, source, url, fetched_at, body):
    """The records of one downloaded workbook or CSV file, told by how it begins; none for anything else."""
    if body[:2] == b"PK":
        rows = wb.workbook_records(body) or []
    elif NO_TABLE_FILE.match(body):
        rows = []
    else:
        header, lines = table_lines(body)
        rows = ((n, {k: v or None for k, v in zip(header, [*line, *[""] * len(header)])}) for n, line in enumerate(lines, 1))
    for row_no, fields in rows:
        yield reply_id, source, url, fetched_at, row_no, fields


def linked_file_records(pages: DataFrame, replies: DataFrame, sources: DataFrame, work_dir: str) -> DataFrame:
    """Rows of the workbooks and CSV files that a run's pages link to, with the run.

    A file is the newest reply to its URL, for the same source, that holds records. The URL may be
    of any form, such as download.do?id=1. A file is decoded once, into ``work_dir``, however many runs link to it.
    """
    links = decode_once(pages, "page_id", ["run_id", "source"], F.concat_ws("\n", "url", "html"), html.html_links, os.path.join(work_dir, "page_links"))
    links = disc.download_links(links, sources)
    wanted = _written(links.select("run_id", "source", "url").distinct(), os.path.join(work_dir, "file_links"))
    fetched = (replies.where((F.col("status") == 200) & (F.octet_length("body") > 0))
                      .join(small_side(wanted.select("source", "url").distinct()), ["source", "url"], "left_semi")
                      .withColumn("fetched_at", F.unix_micros("fetched_at")))
    decode = lambda files: decode_documents(files, ["reply_id", "source", "url", "fetched_at", "body"], FILE_ROWS, decode_linked_file)
    rows = decode_once(fetched, "reply_id", ["source", "url", "fetched_at"], F.col("body"), decode, os.path.join(work_dir, "linked_files"))
    newest = (rows.groupBy("source", "url").agg(F.max(F.struct("fetched_at", "reply_id")).alias("_newest"))
                  .select("source", "url", F.col("_newest.reply_id").alias("reply_id")))
    by_run = wanted.join(newest, ["source", "url"]).select("run_id", "reply_id").distinct()
    return rows.join(by_run, "reply_id").select("run_id", "source", "reply_id", "row_no", "fields")


def kr_list_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole Korean list job, written per source with a manifest per run.

    Records come from the first usable API reply of each run, else from the
    run's matching page tables plus the workbooks and CSV files its pages link to.
    Keys are normalised (lower case, spaces to '_'). Records are written
    partitioned by source, replacing only the sources written; the manifest
    lists each run's origin and record count, linked files included.
    What was decoded is kept under ``decoded``.
    """
    inputs = [table_path(tables_dir, t) for t in ("api_responses", "web_pages", "file_replies")]
    out = output_dir or job_dir(spark, "kr_list_load", *inputs)
    decoded = os.path.join(out, "decoded")
    responses, pages, sources = _responses(spark, tables_dir), _pages(spark, tables_dir), _sources(spark, tables_dir)
    records, outcome, chosen = run_records(responses, pages, sources, work_dir=decoded)
    files = linked_file_records(pages.join(small_side(chosen), "run_id", "left_anti"),
                                read_documents(spark, tables_dir, "file_replies"), sources, decoded)
    file_rows = files.select("run_id", "source", F.lit("linked_file").alias("origin"), F.col("reply_id").alias("origin_id"),
                             F.col("row_no").cast("long").alias("position"), "fields")
    normalised = records.unionByName(file_rows).withColumn("fields", disc.normalized_fields(F.col("fields")))
    written = replace_sources(normalised.sortWithinPartitions("source", "origin", "origin_id", "position"),
                              os.path.join(out, "records"))
    counts = files.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    total = outcome.join(counts, "run_id", "left").select(
        "run_id", "source", F.when((F.col("origin") == "none") & F.col("_n").isNotNull(), "linked_file").otherwise(F.col("origin")).alias("origin"),
        (F.col("n_records") + F.coalesce("_n", F.lit(0))).alias("n_records"))
    run_manifest(total).orderBy("run_id").write.mode("overwrite").json(
        os.path.join(out, "manifest"), ignoreNullFields=False)
    return written


def page_table_records(spark: SparkSession, tables_dir: str, selector: str | None = ".data") -> DataFrame:
    """The first table on each page that ``selector`` names ('#id', '.class', None for any), as header-keyed records."""
    rows = html.table_rows(html.first_tables(_pages(spark, tables_dir), selector))
    return rows.select("page_id", "source", "table_no", "row_no",
                       disc.table_row_fields(F.col("headers"), F.col("th_texts"), F.col("cells")).alias("fields"))
