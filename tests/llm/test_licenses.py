import textwrap
from itertools import product

from pyspark.sql import functions as F

from forecourt.llm import licenses, queries
from forecourt.llm.license_texts import TEMPLATES
from tests.llm.corpus import apply_column_function, generate_text

MIT = " ".join(TEMPLATES["MIT"][0].split())


def test_license_scan_detects_notices_in_sample_documents(spark, corpus_dir, documents):
    markers = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    expected = {
        doc_id: ",".join(name for name in markers if markers[name] in row.text)
        for doc_id, row in documents.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, corpus_dir).collect()
    } == expected
    assert set(expected.values()) >= set(markers)


def test_detects_every_template_regardless_of_surrounding_text(spark):
    prefixes = ["", f"😀 {generate_text(1, 200)} ", f"{generate_text(3, 37)}\n"]
    suffixes = ["", f"\n{generate_text(2, 200)}"]
    cases = [
        (name, *parts)
        for name, texts in TEMPLATES.items()
        for parts in product(prefixes, texts, suffixes)
    ]
    actual = apply_column_function(
        spark, licenses.scan_licenses, ["".join(case[1:]) for case in cases]
    )
    for (name, prefix, text, _), findings in zip(cases, actual, strict=True):
        expected = (name, len(prefix), len(prefix) + len(text.rstrip(".")), True, [])
        assert [
            (f.license, f.start, f.end, f.confirmed, f.differences) for f in findings
        ] == [expected]


def test_detects_shortest_license_names_at_any_block_offset(spark):
    texts = [
        f"{generate_text(seed, seed % 40)} License: MIT {generate_text(-seed, seed % 23)} under CC BY 3.0"
        for seed in range(3000)
    ]
    actual = apply_column_function(
        spark, lambda text: licenses.scan_licenses(text)["license"], texts
    )
    assert actual == [["MIT", "CC-BY-3.0"]] * len(texts)


def test_wording_differences_determine_license_and_confirmation(spark):
    # These notices are altered on purpose.
    texts = [
        textwrap.indent(textwrap.fill(MIT.upper(), 50), " * "),
        MIT.replace("any person", "any individual"),
        MIT.replace("hereby granted", "hereby not granted"),
        "under the GNU Lesser General Public Licence v3",
        "Licensed under CC BY-NC-SA 4.0",
    ]
    actual = [
        [(f.license, f.confirmed, f.differences) for f in row]
        for row in apply_column_function(spark, licenses.scan_licenses, texts)
    ]
    assert actual == [
        [("MIT", True, [])],
        [("MIT", True, ["person -> individual"])],
        [("MIT", False, ["-> not"])],
        [("LGPL-3.0", True, [])],
        [("CC-BY-NC-SA-4.0", True, [])],
    ]


def test_handles_edge_case_texts(spark, no_documents):
    negatives = [
        None,
        "",
        "A driving license needs permission.",
        "Apache License, Version 1.1",
        "license " * 5000,
    ]
    long_text = (
        f"All rights reserved. All rights reserved. {generate_text(1, 50_000)} {MIT}"
    )
    *negative_results, findings = apply_column_function(
        spark, licenses.scan_licenses, [*negatives, long_text]
    )
    assert negative_results == [[]] * len(negatives)
    assert [finding.license for finding in findings] == [
        "All-Rights-Reserved",
        "All-Rights-Reserved",
        "MIT",
    ]
    assert no_documents.select(licenses.scan_licenses(F.col("text"))).collect() == []


def test_custom_templates_replace_defaults(spark):
    custom_templates = {"House": ["Strictly for employees of the dealership"]}
    texts = ["NB: strictly for employees of the dealership!", MIT]
    actual = apply_column_function(
        spark, lambda text: licenses.scan_licenses(text, custom_templates), texts
    )
    assert [[finding.license for finding in row] for row in actual] == [["House"], []]
