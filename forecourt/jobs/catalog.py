"""Data discovery jobs for the table catalog and the business question catalog."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.sql_text import quote_literal
from forecourt.jobs.exports import publish_dimensions
from forecourt.jobs.refresh import refresh_marts
from forecourt.jobs.serving import create_warehouse_with_marts
from forecourt.operators.keyed import union_all
from forecourt.plans.asking import SAVED_QUESTIONS, answer_question
from forecourt.plans.glossary import Glossary, Term
from forecourt.security.grants import ADMIN, SALES_LEAD
from forecourt.security.views import CallerViews
from forecourt.session import materialize, map_concurrently
from forecourt.sources.tables import literal_table, stream_table
from forecourt.warehouse import DOCUMENTED_TABLES, Warehouse

# Example and benchmark questions used to validate a catalog, and the callers to run them as.
VALIDATION_QUESTIONS = tuple(SAVED_QUESTIONS)[:7]
VALIDATION_CALLERS = (ADMIN, SALES_LEAD, "guest@hq.example")

_ENTRY_SCHEMA = "entry_no int, kind string, name string, definition string, synonyms array<string>, column_name string"


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return catalog metadata, row counts and revenue for bronze, silver and the marts, read by catalog name."""
    spark = warehouse.spark

    def describe_table(name: str) -> DataFrame:
        sql_name = warehouse.sql_name(name)
        df = spark.table(sql_name)
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {sql_name}").collect())
        return df.select(
            F.lit(name).alias("table_name"),
            F.lit(properties["quality"]).alias("quality"),
            F.lit(spark.catalog.getTable(sql_name).description).alias("description"),
            F.array_remove(F.split(F.lit(properties["layout_columns"]), ","), "").alias(
                "layout_columns"
            ),
            F.count("*").alias("nb_rows"),
            F.coalesce(
                F.sum("price" if "price" in df.columns else "total_revenue"), F.lit(0)
            ).alias("revenue"),
        )

    return union_all(map_concurrently(spark, describe_table, DOCUMENTED_TABLES))


def publish_questions(
    warehouse: Warehouse,
    glossary: Glossary = Glossary(),
    saved_questions: Mapping[str, str] = SAVED_QUESTIONS,
) -> None:
    """Overwrite the `question_catalog` table with the glossary terms, their synonyms and the saved questions."""
    entries = [
        (kind, term.name, term.sql, list(term.synonyms), term.column)
        for kind, terms in vars(glossary).items()
        for term in terms
    ]
    entries += [
        ("questions", question, definition, [], None)
        for question, definition in saved_questions.items()
    ]
    numbered_entries = [
        (entry_no, *entry) for entry_no, entry in enumerate(entries, start=1)
    ]
    warehouse.table("question_catalog").replace(
        literal_table(warehouse.spark, numbered_entries, _ENTRY_SCHEMA)
    )


def load_question_catalog(warehouse: Warehouse) -> tuple[Glossary, Mapping[str, str]]:
    """Load the published glossary and saved questions, or the built-in defaults if none are published."""
    if not warehouse.table("question_catalog").exists():
        return Glossary(), SAVED_QUESTIONS
    terms = defaultdict(tuple)
    for row in sorted(warehouse.read("question_catalog").collect()):
        terms[row.kind] += (
            Term(row.name, row.definition, tuple(row.synonyms), row.column_name),
        )
    saved_questions = {question.name: question.sql for question in terms["questions"]}
    return (
        Glossary(terms["filters"], terms["measures"], terms["dimensions"]),
        saved_questions,
    )


def _unpivot_answer(answer_df: DataFrame) -> DataFrame:
    """Unpivot a sorted answer to one row per cell. The unpartitioned window covers only one aggregated answer."""
    stack_args = [
        f"{quote_literal(name)}, "
        + (
            f"{name}, double(NULL)"
            if dtype == "string"
            else f"string(NULL), double({name})"
        )
        for name, dtype in answer_df.dtypes
    ]
    indexed_df = answer_df.withColumn("_place", F.monotonically_increasing_id())
    return indexed_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy("_place"))
    ).selectExpr(
        "row_no",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text_value, number_value)",
    )


def check_questions(
    warehouse: Warehouse,
    questions: Sequence[str] = VALIDATION_QUESTIONS,
    callers: Sequence[str] = VALIDATION_CALLERS,
) -> DataFrame:
    """Answer each question using the published catalog and each caller's secured views. Returns one row per cell."""
    views = CallerViews(warehouse)
    catalog = load_question_catalog(warehouse)
    read_view = cache(lambda caller, mart: views.read(f"v_{mart.name}", caller))
    answer_dfs = [
        _unpivot_answer(
            answer_question(question, partial(read_view, caller), *catalog)
        ).selectExpr(
            f"{quote_literal(caller)} AS caller", f"{question_no} AS question_no", "*"
        )
        for caller in callers
        for question_no, question in enumerate(questions, start=1)
    ]
    return union_all(map_concurrently(warehouse.spark, materialize, answer_dfs))


def table_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and the marts from the listing history, and return their catalog metadata and totals."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    publish_dimensions(warehouse, data_dir, ["dim_concession", "dim_date"])
    warehouse.register_layers()
    layers = warehouse.layers()
    layers.load_bronze(stream_table(spark, data_dir, "car_listings"))
    layers.load_silver()
    refresh_marts(warehouse)
    return describe_tables(warehouse)


def question_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the question catalog, and return the answers to its example and benchmark questions for three callers."""
    warehouse = create_warehouse_with_marts(spark, data_dir)
    publish_dimensions(warehouse, data_dir, ["user_group_mapping", "directory_members"])
    publish_questions(warehouse)
    return check_questions(warehouse)
