"""Tests for the table catalog and the question catalog."""

import pytest

from forecourt.jobs import catalog, catalog_sql
from forecourt.plans import questions, questions_sql
from forecourt.plans.asking import SAVED_QUESTIONS
from forecourt.plans.glossary import Glossary, brand_filter
from forecourt.plans.marts import DAILY_KPIS, compute_mart
from forecourt.security.grants import ADMIN, SALES_LEAD, AccessRules
from forecourt.warehouse import Warehouse
from tests.support import assert_matches_sql, collect_sorted


def as_cells(columns, rows):
    return {
        (row_no, column): value
        for row_no, row in enumerate(rows, start=1)
        for column, value in zip(columns, row)
    }


@pytest.fixture(scope="module")
def answers(spark, data_dir):
    results = {}
    for (
        caller,
        question_no,
        row_no,
        column,
        text,
        number,
    ) in catalog.question_catalog_job(spark, data_dir).collect():
        results.setdefault((caller, question_no), {})[row_no, column] = (
            number if text is None else text
        )
    return results


def test_admin_answers_match_reference_sql(answers, duck):
    for question_no, question in enumerate(catalog.VALIDATION_QUESTIONS, start=1):
        expected = duck.sql(getattr(questions_sql, SAVED_QUESTIONS[question].upper()))
        assert answers[ADMIN, question_no] == as_cells(
            expected.columns, expected.fetchall()
        )


def test_non_admin_answers_respect_row_level_security(spark, data_dir, answers):
    visible_df = AccessRules.read(spark, data_dir).visible_to(
        compute_mart(spark, data_dir, DAILY_KPIS), SALES_LEAD
    )
    expected_df = questions.dealers_by_revenue(visible_df)
    assert (
        answers[SALES_LEAD, 1]
        == as_cells(expected_df.columns, expected_df.collect())
        != answers[ADMIN, 1]
    )
    guest_answers = {
        question_no: cells
        for (caller, question_no), cells in answers.items()
        if caller == "guest@hq.example"
    }
    assert guest_answers == {5: answers[ADMIN, 5], 6: answers[ADMIN, 6]}


def test_republishing_overwrites_question_catalog(spark):
    warehouse = Warehouse.scratch(spark)
    catalog.publish_questions(warehouse)
    assert catalog.load_question_catalog(warehouse) == (Glossary(), SAVED_QUESTIONS)
    custom_catalog = Glossary(filters=(brand_filter("Dovrik"),)), {
        "CA par groupe": "group_ranking_new_share"
    }
    catalog.publish_questions(warehouse, *custom_catalog)
    assert catalog.load_question_catalog(warehouse) == custom_catalog


def test_table_catalog_reports_totals_and_metadata(spark, data_dir, duck):
    tables_df = catalog.table_catalog_job(spark, data_dir)
    totals_df = tables_df.select("table_name", "nb_rows", "revenue")
    assert_matches_sql(totals_df.toArrow(), duck, catalog_sql.CATALOG_TABLE_TOTALS)
    assert collect_sorted(
        tables_df.select("table_name", "quality", "layout_columns")
    ) == [
        ("bronze_listings", "bronze", []),
        ("concession_daily_kpis", "gold", ["concession_id", "sale_date"]),
        ("group_scorecard", "gold", ["group_id"]),
        ("listings_detail", "gold", ["concession_id", "sale_date"]),
        ("model_performance", "gold", ["brand", "model"]),
        ("silver_listings", "silver", []),
    ]
    assert (
        len(
            {
                text
                for (text,) in collect_sorted(tables_df.select("description"))
                if "One row per" in text
            }
        )
        == 6
    )
