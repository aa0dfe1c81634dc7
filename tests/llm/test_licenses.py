import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelwright.llm import jobs
from funnelwright.llm.license_templates import TEMPLATES
from funnelwright.llm.licenses import Automaton, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
)

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def render_template(markup: str) -> str:
    """Render a license template with a placeholder copyright holder."""
    text = re.sub(r'<<var[^>]*match="([^"|]*)[^>]*>>', r"\1", markup)
    return re.sub(
        "<<(begin|end)Optional>>", " ", re.sub("<<var[^>]*>>", "Example Inc", text)
    )


@given(st.lists(st.sampled_from("abcde"), max_size=14))
def test_automaton_matches_equivalent_regex(words):
    markup = (
        "<<beginOptional>>e<<endOptional>> A <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> "
        '<<var;words="2">> <<var;match="d|b, a">> <<beginOptional>>a<<endOptional>>'
    )
    spans = [
        (start, end)
        for start in range(len(words))
        for end in range(start, len(words) + 1)
    ]
    matching_spans = [
        span
        for span in spans
        if re.fullmatch("e?a(bc?)?.{1,2}(d|ba)a?", "".join(words[slice(*span)]))
    ]
    maximal_spans = [
        a
        for a in matching_spans
        if not any(a != b and b[0] <= a[0] and a[1] <= b[1] for b in matching_spans)
    ]
    assert (
        list(Automaton(markup).matches([word.encode() for word in words]))
        == maximal_spans
    )


@pytest.mark.parametrize(
    "markup", ["<<beginOptional>>a", "a<<endOptional>>", "a <<other>>", "<<var>>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_detects_each_license_in_code_comment_without_matching_related_licenses(spark):
    texts = [
        f"{prose(1, 50)}\n/* {render_template(template.markup).replace(chr(10), ' * ')} */"
        for template in TEMPLATES
    ]
    actual = collect_sorted(scan_licenses(documents(spark, texts)), "doc_id", "matches")
    for template, (_, matches) in zip(TEMPLATES, actual, strict=True):
        assert (template.label, template.kind, 50) in [match[:3] for match in matches]
        assert {match.label for match in matches} - set(PHRASES) <= {template.label}


def test_mandatory_wording_must_match_exactly(spark):
    [markup] = [
        template.markup
        for template in TEMPLATES
        if template[:2] == ("mit", "full_text")
    ]
    text = render_template(re.sub("<<beginOptional>>.*?<<endOptional>>", "", markup))
    texts = [
        text,
        text.replace("without restriction", "with restriction"),
        text.replace("sublicense,", ""),
    ]
    actual = collect_sorted(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses", "license_score"
    )
    assert actual == [(0, ["mit"], 1.0), (1, [], 0.0), (2, [], 0.0)]


def test_document_licenses_job_matches_naive_search(spark, typical_data, tmp_path):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "MIT\nLICENSE mit-license; mit licenses; émit license",
        EDGE_CASE_TEXTS[-1] + " Apache_License",
    ]
    corpus_df = jobs.read_table(spark, typical_data, "documents").select(
        "doc_id", "text"
    )
    docs_df = corpus_df.union(documents(spark, edge_cases, range(-len(edge_cases), 0)))
    with_conflicting_columns(docs_df, "matches", "n_words", "_scan").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    texts = dict(docs_df.collect())
    actual = jobs.document_licenses(spark, str(tmp_path)).collect()
    assert len(actual) == len(texts) and any(
        "cc-by-nc-4.0" in row.labels for row in actual
    )
    for row in actual:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (texts[row.doc_id] or "").encode().lower().decode(),
        )
        label_by_offset = {
            start: label
            for label, phrase in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(label_by_offset.values())))
        assert row[1:6] == (
            len(words),
            len(label_by_offset),
            min(label_by_offset, default=None),
            max(label_by_offset, default=None),
            labels,
        )
        assert set(label_by_offset.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
