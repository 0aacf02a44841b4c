"""Run the library's jobs from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkwalk.analysis.communities import find_communities
from linkwalk.analysis.distances import click_depth, reach_profile
from linkwalk.analysis.triangles import count_triangles
from linkwalk.plans import graph_store, inputs, sweeps
from linkwalk.plans.dictionary import VertexDictionary
from linkwalk.plans.ingest import (
    ArchiveCatalog,
    summarize_load_status,
    ingest_edge_files,
    store_prepared_graph,
)
from linkwalk.plans.live import LiveRanking
from linkwalk.plans.pictures import export_scored_graph
from linkwalk.plans.refresh import EdgeTable
from linkwalk.plans.requests import process_requests
from linkwalk.plans.resume import resumable_rank
from linkwalk.plans.spam import audit_link_spam
from linkwalk.plans.topics import TopicRankings
from linkwalk.queries.catalog import QUERIES
from linkwalk.queries.graphs import RADIUS
from linkwalk.ranking import walk
from linkwalk.runtime.lineage import temporary_tables
from linkwalk.runtime.session import build_session
from linkwalk.sources.archives import archive_files
from linkwalk.sources.gml import gml_files
from linkwalk.sources.tables import SCHEMAS
from linkwalk.streaming import edges as edge_streams
from linkwalk.streaming import rankings as ranking_streams
from linkwalk.streaming.job import archive_stream, parquet_stream

FORMATS = ("edges", "archives", "zip-files", "gml", "gml-files", "matrices", "points")
#: Maps each streaming job name to its factory and the table that provides its default Parquet schema.
STREAMS = {
    "edges": (edge_streams.EdgeMergeJob, "edges"),
    "degrees": (edge_streams.VertexDegreesJob, "edges"),
    "changes": (edge_streams.EdgeChangesJob, "edge_changes"),
    "daily-gini": (edge_streams.DailyLinkGiniJob, "edges"),
    "archives": (ranking_streams.ArchiveRankJob, "archives"),
    "zip-files": (ranking_streams.ArchiveRankJob, None),
    "ranking": (ranking_streams.RankRefreshJob, "edges"),
    "live-ranking": (ranking_streams.LiveRankJob, "edge_changes"),
    "undirected-ranking": (
        partial(ranking_streams.RankRefreshJob, directed=False),
        "edges",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its report."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("linkwalk").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"linkwalk {options.command}"
    )
    try:
        with temporary_tables():
            options.run(spark, options).show(truncate=False)
    except ValueError as exc:
        parser.error(str(exc))


def _load_graph_input(spark: SparkSession, options: Namespace) -> inputs.GraphInput:
    readers = {"zip-files": archive_files, "gml-files": gml_files}
    df = readers.get(options.format, _read_parquet)(spark, options.input)
    match options.format:
        case "archives" | "zip-files":
            return inputs.archive_input(df)
        case "gml" | "gml-files":
            return inputs.gml_input(df, options.skip_lines)
        case "matrices":
            return inputs.matrix_input(df, options.column_is_source)
        case "points" if options.neighbours:
            return inputs.knn_graph_input(df, options.neighbours)
        case "points":
            return inputs.point_input(df, options.radius)
    vertices = options.vertices and spark.read.parquet(options.vertices)
    return inputs.edge_input(df, vertices, directed=not options.undirected)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _write_and_reload(df: DataFrame, output_path: str) -> DataFrame:
    df.write.parquet(output_path)
    return df.sparkSession.read.parquet(output_path)


def _run_damping_sweep(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank at several damping factors and write scores, convergence and inequality metrics."""
    settings = (
        options.dampings,
        options.max_iterations,
        options.correction,
        options.stop,
    )
    return sweeps.damping_sweep(
        _load_graph_input(spark, options), options.output, *settings
    ).read("summary")


def _run_jump_sweep(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank under several jump models and write scores, convergence and inequality metrics."""
    settings = (
        options.jumps,
        options.damping,
        options.max_iterations,
        options.correction,
        options.stop,
    )
    return sweeps.jump_sweep(
        _load_graph_input(spark, options), options.output, *settings
    ).read("summary")


def _run_study(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare converged scores across pairs of jump model and damping factor."""
    runs = [
        (jump, float(damping)) for jump, damping in options.model or sweeps.STUDY_RUNS
    ]
    store = sweeps.model_study(
        _load_graph_input(spark, options),
        options.output,
        runs,
        walk.Accuracy(options.accuracy),
    )
    return store.read("summary")


def _audit_spam(spark: SparkSession, options: Namespace) -> DataFrame:
    """Flag top-ranked pages with little support from trusted pages and write a ranking without them."""
    trusted = spark.read.parquet(options.trusted)
    audit = audit_link_spam(
        _load_graph_input(spark, options).graph,
        trusted,
        options.output,
        damping=options.damping,
    )
    return audit.where("suspect")


def _write_listing(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute an unweighted ranking and write all vertices as text, in descending score order."""
    settings = (options.damping, options.max_iterations, options.threshold)
    return sweeps.mapreduce_report(
        _load_graph_input(spark, options), options.output, *settings
    ).select("line")


def _export_plot_data(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export scored, labelled vertices and their edges for plotting."""
    settings = (options.damping, options.max_iterations, options.attribute)
    return export_scored_graph(
        _load_graph_input(spark, options), options.output, *settings
    ).read("vertices")


def _serve_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    """Process a table of ranking requests."""
    requests = spark.read.parquet(options.requests)
    return process_requests(_load_graph_input(spark, options), requests, options.output)


def _rank(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank one graph without pruning it, resuming from the checkpoint in the output folder."""
    walk_config = walk.Walk(
        options.damping, options.max_iterations, correction=options.correction
    )
    resumed = resumable_rank(
        _load_graph_input(spark, options),
        options.output,
        walk_config,
        options.save_every,
    )
    return resumed.ranking.with_outcome().orderBy("score", ascending=False)


def _prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Make a graph directed, assign vertex ids, prune it and store it with its label dictionary."""
    return store_prepared_graph(
        _load_graph_input(spark, options), options.output
    ).table("labels")


def _store(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build a graph store that later rankings can read without shuffling the edges."""
    return graph_store.prepare_store(
        _load_graph_input(spark, options), options.output, not options.keep_sinks
    ).size()


def _rank_store(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank a stored graph and write its scores per model."""
    return graph_store.rank_store(
        spark, options.input, options.output, options.models, options.damping
    )


def _rank_topics(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank a stored graph for each topic that is new or whose targets have changed."""
    rankings = TopicRankings(spark, options.output)
    targets = spark.read.parquet(options.targets)
    rankings.refresh(
        graph_store.StoredGraph(spark, options.input), targets, options.damping
    )
    return rankings.topics()


def _init_live_ranking(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create a live ranking that can be updated incrementally as edges change."""
    ranking = LiveRanking(spark, options.output)
    ranking.create(
        _load_graph_input(spark, options).graph, options.accuracy, options.damping
    )
    return ranking.scores().orderBy("score", ascending=False)


def _push_changes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply a batch of upserts and deletes to a live ranking."""
    ranking = LiveRanking(spark, options.output)
    ranking.apply(spark.read.parquet(options.input), options.batch)
    ranking.check()
    return ranking.scores().orderBy("score", ascending=False)


def _add_keys(spark: SparkSession, options: Namespace) -> DataFrame:
    """Assign stable ids to a table's new keys and add them to a stored dictionary."""
    keys = (
        spark.read.parquet(options.input)
        .unpivot([], options.columns, "column", "key")
        .select("key")
    )
    dictionary = VertexDictionary(spark, options.output)
    dictionary.add(keys, options.load)
    return dictionary.loads()


def _detect_communities(spark: SparkSession, options: Namespace) -> DataFrame:
    """Group the vertices into connected communities of high modularity."""
    return _write_and_reload(
        find_communities(_load_graph_input(spark, options).graph, options.resolution),
        options.output,
    )


def _count_triangles(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each vertex."""
    return _write_and_reload(
        count_triangles(_load_graph_input(spark, options).graph), options.output
    )


def _estimate_reachability(spark: SparkSession, options: Namespace) -> DataFrame:
    """Estimate the number of vertex pairs within each hop count, and the effective diameter."""
    return _write_and_reload(
        reach_profile(_load_graph_input(spark, options).graph, options.precision),
        options.output,
    )


def _compute_seed_distances(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute the hop distance from each topic's seeds to every vertex."""
    seeds = spark.read.parquet(options.seeds)
    return _write_and_reload(
        click_depth(_load_graph_input(spark, options).graph, seeds), options.output
    )


def _ingest_archives(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load zipped GML graphs into a catalog of vertex and edge tables."""
    catalog = ArchiveCatalog(spark, options.output)
    catalog.load(
        (_read_parquet if options.table else archive_files)(spark, options.input)
    )
    return catalog.report()


def _ingest_edges(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a folder of CSV edge lists into a merged edge table."""
    return summarize_load_status(
        ingest_edge_files(spark, options.input, options.output)
    )


def _merge_changes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge upserts and deletes into a stored edge table."""
    table = EdgeTable(spark, options.output)
    if options.initial_edges:
        table.create(
            inputs.edge_input(spark.read.parquet(options.initial_edges)).graph.edges
        )
    table.merge(spark.read.parquet(options.input))
    return table.edges()


def _run_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job until it has processed all available files in a folder."""
    job_factory, table_name = STREAMS[options.job]
    if table_name is None:
        stream = archive_stream(spark, options.input, options.files_per_batch)
    else:
        schema = options.schema or SCHEMAS[table_name]
        stream = parquet_stream(spark, options.input, schema, options.files_per_batch)
    return job_factory(spark, options.output).catch_up(stream)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a folder of tables and write the result to a new folder."""
    return _write_and_reload(
        QUERIES[options.name](spark, options.input), options.output
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="linkwalk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, **kwargs
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            **kwargs,
        )
        subparser.add_argument("input", help="a Parquet table or a folder of files")
        subparser.add_argument("output", help="a folder on shared storage")
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    def build_parent_parser(name: str, **kwargs) -> ArgumentParser:
        parent = ArgumentParser(add_help=False)
        parent.add_argument(name, **kwargs)
        return parent

    graph_parser = build_parent_parser("--format", choices=FORMATS, default="edges")
    graph_parser.add_argument(
        "--vertices", help="edges: a Parquet table of known vertices"
    )
    graph_parser.add_argument(
        "--undirected", action="store_true", help="edges: ignore direction"
    )
    graph_parser.add_argument(
        "--skip-lines", type=int, default=0, help="gml: leading lines to drop"
    )
    graph_parser.add_argument(
        "--column-is-source", action="store_true", help="matrices: transpose"
    )
    graph_parser.add_argument(
        "--radius", type=float, default=RADIUS, help="points: linking distance"
    )
    graph_parser.add_argument(
        "--neighbours", type=int, help="points: link each to this many nearest instead"
    )
    damping_parser = build_parent_parser("--damping", type=float, default=walk.DAMPING)
    max_iter_parser = build_parent_parser(
        "--max-iterations", type=int, default=walk.MAX_ITERATIONS
    )
    correction_parser = build_parent_parser(
        "--correction", choices=walk.CORRECTIONS, default="dangling"
    )
    stop_parser = build_parent_parser(
        "--max-iterations", type=int, help="by default 1000, or none with --accuracy"
    )
    stop_parser.add_argument(
        "--accuracy",
        dest="stop",
        type=lambda error: walk.Accuracy(float(error)),
        default=walk.Tolerance(),
        metavar="ERROR",
        help="run until every score is within this relative error of its limit",
    )

    add_arg = add_command(
        "damping-sweep",
        _run_damping_sweep,
        graph_parser,
        stop_parser,
        correction_parser,
    )
    add_arg("--dampings", type=float, nargs="+", default=walk.SWEEP_DAMPINGS)
    add_arg = add_command(
        "jump-sweep",
        _run_jump_sweep,
        graph_parser,
        damping_parser,
        stop_parser,
        correction_parser,
    )
    add_arg(
        "--jumps", nargs="+", choices=list(walk.JUMP_MODELS), default=walk.SWEEP_JUMPS
    )
    add_arg = add_command("study", _run_study, graph_parser)
    add_arg(
        "--model",
        nargs=2,
        action="append",
        metavar=("JUMP", "DAMPING"),
        help="may be repeated",
    )
    add_arg(
        "--accuracy",
        type=float,
        default=1e-5,
        metavar="ERROR",
        help="the relative error of every score",
    )
    add_arg = add_command("audit-spam", _audit_spam, graph_parser, damping_parser)
    add_arg(
        "--trusted",
        required=True,
        help="a Parquet table of trusted ids with optional weights",
    )
    add_arg = add_command("listing", _write_listing, graph_parser, damping_parser)
    add_arg("--max-iterations", type=int, default=walk.MAPREDUCE_MAX_ITERATIONS)
    add_arg("--threshold", type=float, default=walk.MAPREDUCE_THRESHOLD)
    add_arg = add_command(
        "picture", _export_plot_data, graph_parser, damping_parser, max_iter_parser
    )
    add_arg(
        "--attribute",
        default="club",
        help="shown instead of the key if every vertex has it",
    )
    add_arg = add_command("requests", _serve_requests, graph_parser)
    add_arg("--requests", required=True, help="a Parquet table of requests")
    add_arg = add_command(
        "rank", _rank, graph_parser, damping_parser, max_iter_parser, correction_parser
    )
    add_arg("--save-every", type=int, default=10, help="steps between saves")
    add_command("prepare", _prepare, graph_parser)
    add_arg = add_command("store", _store, graph_parser)
    add_arg(
        "--keep-sinks",
        action="store_true",
        help="do not drop the vertices without out-edges",
    )
    add_arg = add_command("rank-store", _rank_store, damping_parser)
    add_arg(
        "--models",
        nargs="+",
        choices=graph_store.RANKING_MODELS,
        default=["traditional"],
    )
    add_arg = add_command("rank-topics", _rank_topics, damping_parser)
    add_arg(
        "--targets",
        required=True,
        help="a Parquet table of topic, id and optional weight",
    )
    add_arg = add_command(
        "start-live", _init_live_ranking, graph_parser, damping_parser
    )
    add_arg(
        "--accuracy",
        type=float,
        default=1e-3,
        metavar="ERROR",
        help="the relative error of every score",
    )
    add_arg = add_command("push-changes", _push_changes)
    add_arg(
        "--batch",
        type=int,
        help="the delivery's number from 1; one that came before is ignored",
    )
    add_arg = add_command("add-keys", _add_keys)
    add_arg("--load", required=True, help="the name of this load")
    add_arg(
        "--columns",
        nargs="+",
        default=["src", "dst"],
        help="the columns that hold keys",
    )
    add_arg = add_command("communities", _detect_communities, graph_parser)
    add_arg(
        "--resolution", type=float, default=1.0, help="higher gives smaller communities"
    )
    add_command("triangles", _count_triangles, graph_parser)
    add_arg = add_command("reach", _estimate_reachability, graph_parser)
    add_arg(
        "--precision",
        type=int,
        default=11,
        help="a sketch takes up to 2 to this power bytes",
    )
    add_arg = add_command("depth", _compute_seed_distances, graph_parser)
    add_arg("--seeds", required=True, help="a Parquet table of topic and id")
    add_arg = add_command("ingest-archives", _ingest_archives)
    add_arg(
        "--table",
        action="store_true",
        help="the input is a Parquet table of path and content",
    )
    add_command("ingest-edges", _ingest_edges)
    add_arg = add_command("merge-changes", _merge_changes)
    add_arg(
        "--initial-edges", help="a Parquet table of edge rows to create the table from"
    )
    add_arg = add_command("stream", _run_stream)
    add_arg("--job", choices=list(STREAMS), required=True)
    add_arg(
        "--schema", help="the columns of the files, such as 'src string, dst string'"
    )
    add_arg("--files-per-batch", type=int)
    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    add_arg = add_command(
        "query",
        _run_query,
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    add_arg(
        "--name",
        choices=list(QUERIES),
        required=True,
        metavar="NAME",
        help="one of those below",
    )
    return parser
