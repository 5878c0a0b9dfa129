"""Queries that load, validate, profile and update the link dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkrank.jobs import dumps as jobs
from linkrank.operators import addresses, changes, degrees, sketches, triples
from linkrank.plans.storage import materialize, new_scratch_path
from linkrank.queries import inputs
from linkrank.sources.tables import read_table, write_table


def parse_triples(spark: SparkSession, sf_dir: str, strict: bool = False) -> DataFrame:
    """Parse the dump into a table of triples and quarantine malformed lines."""
    lines = read_table(spark, sf_dir, "link_lines")
    output_dir = new_scratch_path(spark, "triples")
    return jobs.load_triples(
        lines, f"{output_dir}/table", f"{output_dir}/quarantine", strict
    )


def distinct_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write deduplicated edges with their line and distinct predicate counts."""
    edges = triples.aggregate_edges(inputs.load_dump_triples(spark, sf_dir))
    return write_table(edges, new_scratch_path(spark, "edges"))


def adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each page's sorted adjacency list and out-degree for reuse by ranking jobs."""
    return jobs.write_adjacency_tables(
        inputs.dump_graph(spark, sf_dir), new_scratch_path(spark, "adjacency")
    )


def sort_by_out_degree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort all source pages by out-degree."""
    return degrees.sort_by_out_degree(inputs.load_dump_edges(spark, sf_dir))


def top_out_degree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten pages by out-degree."""
    return degrees.top_out_degree(inputs.load_dump_edges(spark, sf_dir))


def dump_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count blank, comment, malformed, anomalous and duplicate lines per dump file."""
    return triples.build_quality_report(read_table(spark, sf_dir, "link_lines"))


def graph_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of summary statistics for the dump graph."""
    return degrees.summarise_graph(inputs.load_dump_edges(spark, sf_dir))


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pages by in-degree and by out-degree."""
    return degrees.degree_distribution(inputs.load_dump_edges(spark, sf_dir))


def node_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find URLs that differ only in case or fragment and therefore split one page's rank."""
    return addresses.find_url_variants(inputs.load_dump_edges(spark, sf_dir))


def host_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the page graph into a weighted host graph."""
    return addresses.aggregate_links_by_host(inputs.load_dump_edges(spark, sf_dir))


def approx_graph_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct page and link counts per dump file and overall."""
    return sketches.estimate_graph_size(inputs.load_dump_triples(spark, sf_dir))


def approx_heavy_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find targets that appear in at least 0.2% of the dump's triples."""
    return sketches.find_frequent_targets(inputs.dump_links(spark, sf_dir))


def sample_dump(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Write a sample dump with all links from 10% of the source pages, and return those links."""
    lines = read_table(spark, sf_dir, "link_lines")
    sampled_triples = jobs.write_sample_dump(
        lines, new_scratch_path(spark, "trial"), seed=seed
    )
    return sampled_triples.selectExpr("line_id", "subject AS src", "object AS dst")


def apply_link_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create an edge table from the dump and merge the change feed into it."""
    edge_table = jobs.EdgeTable(spark, new_scratch_path(spark, "edges"))
    edge_table.create(inputs.dump_links(spark, sf_dir))
    edge_table.merge(read_table(spark, sf_dir, "link_changes"))
    return edge_table.edges()


def link_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each link's validity intervals (SCD Type 2 history)."""
    change_feed = read_table(spark, sf_dir, "link_changes")
    history = changes.build_link_history(inputs.dump_links(spark, sf_dir), change_feed)
    return write_table(history, new_scratch_path(spark, "history"))


def dump_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the links added or removed in the dump relative to the older crawl."""
    catalog = read_table(spark, sf_dir, "page_catalog")
    crawl_links = changes.resolve_link_urls(
        inputs.load_crawl_links(spark, sf_dir), catalog
    )
    link_diff = changes.diff_links(crawl_links, inputs.dump_links(spark, sf_dir))
    return write_table(link_diff, new_scratch_path(spark, "differences"))


def page_id_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the dump's URLs into the catalog's page ID mapping and report each URL's origin."""
    catalog = read_table(spark, sf_dir, "page_catalog")
    dump_urls = materialize(jobs.extract_dump_urls(inputs.dump_links(spark, sf_dir)))
    return (
        _extend_page_dictionary(catalog, dump_urls)
        .read()
        .join(catalog.groupBy("url").agg(expr("min(page_id) AS old_id")), "url", "left")
        .join(dump_urls.selectExpr("url", "true AS in_dump"), "url", "left")
        .fillna(False, ["in_dump"])
    )


def encoded_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dump's URL-to-URL links encoded as page IDs, matching the crawl's format."""
    links = materialize(inputs.dump_links(spark, sf_dir))
    catalog = read_table(spark, sf_dir, "page_catalog")
    dictionary = _extend_page_dictionary(catalog, jobs.extract_dump_urls(links))
    return write_table(dictionary.encode(links), new_scratch_path(spark, "edges"))


def _extend_page_dictionary(catalog: DataFrame, urls: DataFrame) -> jobs.PageDictionary:
    spark = catalog.sparkSession
    dictionary = jobs.PageDictionary(spark, new_scratch_path(spark, "dictionary"))
    dictionary.create(catalog)
    dictionary.upsert(urls)
    return dictionary
