"""Tests for the glossary and natural-language questions in French."""

import re
from datetime import date
from functools import cache
from itertools import compress

import pytest
from pyspark.sql import functions as F

from forecourt.plans import questions_sql
from forecourt.plans.asking import answer_question
from forecourt.plans.glossary import FILTERS, Glossary, UnknownTermError, brand_filter
from forecourt.plans.marts import MARTS, compute_mart
from forecourt.plans.marts_sql import LISTINGS_DETAIL
from forecourt.security.grants import SALES_LEAD, AccessRules
from forecourt.session import materialize, map_concurrently
from forecourt.sources.tables import literal_table
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def read_mart(spark, data_dir):
    return cache(lambda mart: materialize(compute_mart(spark, data_dir, mart)))


def test_synonyms_resolve_to_same_request():
    glossary = Glossary(filters=(*FILTERS, brand_filter("Calmèze")))
    expected = glossary.request(
        ["ca_total", "prix_moyen"], ["brand"], ["VO", "Calmèze"]
    )
    measures = ["chiffre d'affaires", "CA", "average price"]
    assert glossary.request(measures, ["marque"], ["occasions", "calmeze"]) == expected
    with pytest.raises(UnknownTermError, match="marge"):
        glossary.request(["marge"])
    with pytest.raises(UnknownTermError):
        glossary.request(filters=["CA"])


@pytest.mark.parametrize(
    ("question", "answer"),
    [
        (
            "Quel est le top 10 des concessions par chiffre d'affaires ?",
            "TOP_DEALERS_BY_REVENUE",
        ),
        (
            "Quelle est la part de véhicules électriques par groupe de concessions ?",
            "EV_SHARE_BY_GROUP",
        ),
        ("Quel est le modèle le plus vendu ce mois-ci ?", "BEST_MODEL_OF_MONTH"),
        ("Classement des groupes par CA et part de neuf", "GROUP_RANKING_NEW_SHARE"),
        ("Évolution mensuelle des ventes EV", "MONTHLY_EV_TREND"),
        ("Quelles concessions ont le plus de véhicules neufs ?", "TOP_DEALERS_BY_NEW"),
        ("Modèles les plus vendus", "TOP_MODELS_BY_VOLUME"),
        ("Quel groupe a la meilleure part EV ?", "BEST_EV_GROUP"),
        ("top 3 modeles par revenue", "TOP_MODELS_BY_REVENUE"),
        (
            "Prix moyen des brisanne d'occasion par année d'immatriculation",
            "USED_PRICE_BY_YEAR",
        ),
    ],
)
def test_saved_questions_match_reference_sql(read_mart, duck, question, answer):
    assert_matches_sql(
        answer_question(question, read_mart).toArrow(),
        duck,
        getattr(questions_sql, answer),
        ordered=True,
    )


@pytest.mark.parametrize(
    ("question", "selection"),
    [
        (
            "Prix moyen par modèle Dovrik en occasion ?",
            "model, round(mean(price)) WHERE brand = 'Dovrik' AND etat <> 'Neuf' GROUP BY 1 ORDER BY 1 NULLS FIRST",
        ),
        (
            "Combien de voitures essence + GPL dans la région haute vervane en novembre ?",
            "count(*) WHERE energy = 'Essence + GPL' AND region = 'Haute-Vervane' AND month(sale_date) = 11",
        ),
        (
            "Les 2 villes avec le CA le plus faible ce mois-ci",
            "city, sum(price) WHERE sale_date >= '2026-01-01' GROUP BY 1 ORDER BY 2, 1 LIMIT 2",
        ),
        (
            "Quel segment a le plus de Dovrik en 2026 ?",
            "segment, count(*) WHERE brand = 'Dovrik' AND year(sale_date) = 2026 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1",
        ),
        (
            "Prix moyen des brisanne d'occasion par énergie",
            """energy, round(mean(price)) WHERE trim(lower(strip_accents(model))) = 'brisanne' AND etat <> 'Neuf'
               GROUP BY 1 ORDER BY 1 NULLS FIRST""",
        ),
        ("Volume du segment A", "count(*) WHERE segment = 'A'"),
        (
            "CA des Orsique et des Dovrik en octobre et novembre",
            "sum(price) WHERE brand IN ('Orsique', 'Dovrik') AND month(sale_date) IN (10, 11)",
        ),
    ],
)
def test_ad_hoc_questions_match_reference_sql(read_mart, duck, question, selection):
    assert (
        answer_question(question, read_mart).collect()
        == duck.sql(f"FROM ({LISTINGS_DETAIL}) SELECT {selection}").fetchall()
    )


# Synthetic listings, kept small so the expected results can be computed by hand.
SAMPLE_DETAIL_SCHEMA = (
    "sale_date date, concession_id string, concession_name string, brand string, model string, segment string, "
    "year_immat int, km int, price int"
)
SAMPLE_DETAIL_ROWS = [
    (
        date(2025, 10, 4),
        "C1",
        "Garage Nord",
        "Dovrik",
        "Brisanne",
        "B",
        2020,
        90_000,
        1000,
    ),
    (
        date(2025, 11, 20),
        "C1",
        "Garage Nord",
        "Dovrik",
        "Brisanne",
        "B-EV",
        2020,
        10_000,
        2000,
    ),
    (
        date(2025, 12, 31),
        "C1",
        "Garage Nord",
        "Orsique",
        "Holmanne",
        "B-SUV",
        2021,
        20_000,
        40_000,
    ),
    (
        date(2026, 1, 3),
        "C2",
        "Garage Nord",
        "Dovrik",
        "Brisanne",
        "VAN",
        2023,
        30_000,
        8000,
    ),
    (
        date(2026, 1, 4),
        "C3",
        "Garage Sud",
        "Veltrane",
        "Calvique",
        "C",
        2020,
        85_000,
        16_000,
    ),
]


@pytest.fixture(scope="module")
def small_detail(spark):
    constant_exprs = [
        "'Diesel' AS energy",
        "'Occasion - Bon' AS etat",
        "'Groupe Un' AS group_name",
        "'Ouest' AS region",
    ]
    return literal_table(spark, SAMPLE_DETAIL_ROWS, SAMPLE_DETAIL_SCHEMA).selectExpr(
        "*", *constant_exprs
    )


@pytest.mark.parametrize(
    ("question", "answer"),
    [
        ("CA d'octobre à décembre", [(43_000,)]),
        ("CA de décembre à janvier 2026", [(64_000,)]),
        ("Combien d'annonces du 20 novembre 2025 au 3 janvier 2026 ?", [(3,)]),
        ("Quelles concessions ont plus de 2 annonces ?", [("Garage Nord", "C1", 3)]),
        ("Quelles concessions ont plus de 1000 annonces ?", []),
        (
            "Concessions avec moins de 3 annonces",
            [("Garage Nord", "C2", 1), ("Garage Sud", "C3", 1)],
        ),
        ("Combien de concessions ?", [(3,)]),
        ("Prix moyen des Brisanne de 2020", [(1500,)]),
        (
            "Classement des marques par CA",
            [("Orsique", 40_000), ("Veltrane", 16_000), ("Dovrik", 11_000)],
        ),
        ("CA des citadines", [(3000,)]),
        ("CA des SUV et des utilitaires", [(48_000,)]),
        ("Combien de VO à moins de 16 000 € ?", [(3,)]),
        ("Prix moyen des occasions de plus de 85 000 km", [(1000,)]),
        (
            "Quels modèles ont un prix moyen d'au moins 16000 euros ?",
            [("Calvique", 16_000), ("Holmanne", 40_000)],
        ),
        (
            "Évolution du CA",
            [
                (date(2025, 10, 1), 1000),
                (date(2025, 11, 1), 2000),
                (date(2025, 12, 1), 40_000),
                (date(2026, 1, 1), 24_000),
            ],
        ),
    ],
)
def test_date_ranges_thresholds_counts_and_ordering(small_detail, question, answer):
    assert answer_question(question, lambda mart: small_detail).collect() == answer


def test_entity_name_matches_many_spelling_variants(small_detail):
    replicated_df = small_detail.filter("price = 1000").selectExpr(
        "*", "explode(sequence(1, 12000)) AS n"
    )
    variants_df = replicated_df.withColumn(
        "brand", F.expr("concat(brand, translate(bin(n), '01', '.!'))")
    )
    assert answer_question("CA des Dovrik", lambda mart: variants_df).collect() == [
        (12_000_000,)
    ]


def test_rejects_only_unanswerable_sample_questions(spark, samples):
    sample_dir = str(samples / "sf0.01")
    marts = {mart: compute_mart(spark, sample_dir, mart) for mart in MARTS}

    def is_rejected(question):
        try:
            return not answer_question(question, marts.get).columns
        except UnknownTermError:
            return True

    questions_df = spark.read.parquet(f"{sample_dir}/business_questions.parquet")
    questions = sorted({row.question or "" for row in questions_df.collect()})
    unanswerable_re = re.compile(r"^\s*$|vendeur|rouges|Pourquoi|sera|marge|Supprime")
    assert list(
        compress(questions, map_concurrently(spark, is_rejected, questions))
    ) == list(filter(unanswerable_re.search, questions))


@pytest.mark.parametrize(
    "question",
    [
        "CA des Dovrick",
        "CA sauf occasion",
        "CA par marque à 20000",
        "Plus de 5 annonces",
        "Concessions avec plus de 5",
        "Marques avec un prix moyen > 200",
        "CA de 2020",
        "CA du 31 novembre au 2 décembre 2025",
        "Meilleur modèle par région",
        "?",
        None,
    ],
)
def test_rejects_questions_that_cannot_be_fully_parsed(read_mart, question):
    with pytest.raises(UnknownTermError):
        answer_question(question, read_mart)


def test_entities_hidden_by_row_level_security_are_unknown_terms(
    spark, data_dir, read_mart
):
    rules = AccessRules.read(spark, data_dir)
    question = "CA du groupe Réseau Isquerol"
    assert answer_question(question, read_mart).first()[0] > 0
    with pytest.raises(UnknownTermError):
        answer_question(
            question, lambda mart: rules.secured(mart, read_mart(mart), SALES_LEAD)
        )
