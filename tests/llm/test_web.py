"""Tests for URL filtering and language identification, using synthetic sites and languages."""

import random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from streamlens.llm import definitions, queries
from streamlens.llm.tables import SCHEMAS, read_corpus_table
from streamlens.llm.web.language_id import (
    extract_document_evidence,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
)
from streamlens.llm.web.language_model import fit_language_model
from streamlens.llm.web.markup import extract_alias_urls
from streamlens.llm.web.url_filter import filter_urls
from streamlens.llm.web.urls import resolve_url
from streamlens.sinks.tables import create_local_df
from tests.llm.corpora import (
    query_corpus,
    edge_case_texts,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

RULES_SCHEMA = "verdict string, host string, path string"
ALPHABETS = {"de": "abcdefgh", "fr": "stuvwxyz"}
SHARED_WORD = "milk"


def canonical_link_html(url: str) -> str:
    return f'<head><link rel="canonical" href="{url}"></head>'


def create_pages_df(spark, rows):
    return with_conflicting_columns(create_local_df(spark, rows, SCHEMAS["pages"]))


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [
        (lang, f"{generate_text(0, 3000, alphabet)} {SHARED_WORD}")
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [(None, "ignored"), ("de", None)]
    return fit_language_model(create_local_df(spark, rows, "lang string, text string"))


def test_resolve_url_matches_urljoin(spark):
    references = (
        "g ./g g/ /g //h/x ?y g?y#s . .. ../ ../g ../../../g /./g g/../h http://o/p"
    )
    base_urls = "https://a/b/c/d?q", "http://a"
    rows = [
        (base_url, reference)
        for base_url in base_urls
        for reference in references.split()
    ]
    df = create_local_df(spark, rows, "base string, reference string")
    resolved_df = df.withColumn("url", resolve_url(F.col("base"), F.col("reference")))
    assert_same_rows(resolved_df, [(*row, urljoin(*row)) for row in rows])


def test_extract_alias_urls_handles_markup_variants(spark):
    cases = {
        "<LINK HREF=/a REL=Canonical>": ["/a"],
        "<link data-href='/no' href = '/a?x=1&amp;y' rel='alternate canonical'/>": [
            "/a?x=1&y"
        ],
        """<meta content="0; URL='/b'" http-equiv="Refresh">""": ["/b"],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="/s">': [],
        f"<!-- {canonical_link_html('/c')} --><script>'{canonical_link_html('/d')}'</script>": [],
    }
    df = create_local_df(spark, zip(cases), "html string")
    assert_same_rows(df.withColumn("found", extract_alias_urls("html")), cases.items())


def test_url_rules_match_sql_definition(spark, small_lab, tmp_path):
    rng = random.Random(3)
    url_parts = (
        ["http://", "HTTPS://", "://", "", "a://b://"],
        ["", "www.", "x.www.", "É.", "not", "user@"],
        [
            "example.com",
            "EXAMPLE.COM",
            "com",
            "example.net",
            "example.com:80",
            "example.com.",
            "",
        ],
        ["", "/", "/en", "/en/", "/EN/", "/es/\n1", "/fr/?a", "?/en/", "#/en/"],
    )
    urls = [None, *("".join(map(rng.choice, url_parts)) for _ in range(1500))]
    for data_dir in (small_lab, write_corpus(tmp_path, pages=enumerate(urls))):
        verdicts_df = queries.url_verdicts(spark, data_dir)
        expected = query_corpus(data_dir, definitions.MATCHING_URL_RULES)
        assert_same_rows(verdicts_df.select(expected.column_names), expected)
        matched_rules = (
            verdicts_df.select("rule", "verdict").dropna().distinct().collect()
        )
        assert set(matched_rules) <= {
            (host + path, verdict) for verdict, host, path in queries.URL_RULES
        }


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
def test_blocks_propagate_to_aliases_unless_one_is_allowlisted(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("streamlens.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    rules = [
        ("block", "BAD.test", None),
        ("allow", "good.test", "/"),
        ("block", None, "/"),
    ]
    rules += [
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
        (None, "any.test", "/"),
    ]
    cases = [
        (
            "http://any.test/uncrawled-target",
            canonical_link_html("https://bad.test/1"),
            "block",
        ),
        ("https://any.test/uncrawled-target?utm_source=a#b", None, "block"),
        ("http://any.test/uncrawled-target?page=2", None, "allow"),
        ("http://bad.test/2", canonical_link_html("//any.test/moved"), "block"),
        ("http://any.test/moved", canonical_link_html("moved"), "block"),
        (
            "http://any.test/sub/x",
            '<meta http-equiv=refresh content="0;url=../moved">',
            "block",
        ),
        ("http://hop.test/0", "", "block"),
        ("http://bad.test/3", canonical_link_html("http://good.test/3"), "block"),
        ("http://good.test/3", None, "allow"),
        (
            "http://any.test/beside-both",
            canonical_link_html("http://bad.test/3"),
            "allow",
        ),
        ("http://any.test/ping", canonical_link_html("/pong"), "allow"),
        ("http://any.test/pong", canonical_link_html("/ping"), "allow"),
        ("http://tie.test/", None, "allow"),
        (None, canonical_link_html("http://bad.test/1"), "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[0])]
    redirects = [
        (f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(12)
    ]
    redirects += [
        ("http://hop.test/12", "http://x.bad.test"),
        (None, "http://bad.test/1"),
    ]
    verdicts_df = filter_urls(
        create_pages_df(
            spark, [(page_id, url, html) for page_id, (url, html, _) in rows]
        ),
        create_local_df(spark, rules, RULES_SCHEMA),
        create_local_df(spark, redirects, "url string, target string"),
    )
    assert_same_rows(
        verdicts_df.select("page_id", "verdict"), [(n, case[2]) for n, case in rows]
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
def test_page_metadata_determines_language_only_for_ambiguous_text(
    spark, two_languages, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("streamlens.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    background_pages = [
        (
            None,
            f"http://www.{lang}-site.test/",
            f'<html lang="{lang}">{generate_text(n, 40, alphabet)}',
        )
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    french_html = f"<nav>{generate_text(1, 500, ALPHABETS['de'])}</nav>{generate_text(1, 40, ALPHABETS['fr'])}"
    cases = {
        ("http://new.test/", SHARED_WORD): None,
        ("http://a.test/", f"<HTML LANG='fr-CA'>{SHARED_WORD}"): "fr",
        (
            "http://b.test/",
            f'<meta http-equiv="Content-Language" content="de">{SHARED_WORD}',
        ): "de",
        ("http://new.fr/", SHARED_WORD): "fr",
        ("http://user@new.co.at:8080/", SHARED_WORD): "de",
        ("http://www.fr-site.test/", SHARED_WORD): "fr",
        ("http://sibling.de-site.test/", SHARED_WORD): "de",
        ("http://www.de-site.test/", f'<html lang="de">{french_html}'): "fr",
        (None, french_html): "fr",
        ("http://www.de-site.test/", '<html lang="de">совсем другой язык'): None,
        ("http://www.de-site.test/", None): None,
    }
    pages_df = create_pages_df(
        spark,
        background_pages + [(page_id, *case) for page_id, case in enumerate(cases)],
    )
    result_df = identify_languages(
        extract_page_evidence(pages_df), two_languages, ["page_id"]
    )
    actual_df = result_df.dropna(subset="page_id").select(
        "page_id", F.when(result_df.kept, result_df.language)
    )
    assert_same_rows(actual_df, enumerate(cases.values()))


def test_identifies_languages_of_held_out_documents(spark, data_root):
    documents_df = read_corpus_table(spark, str(data_root / "sf0.01"), "documents")
    model = fit_language_model(documents_df.filter("doc_id < 500"))
    test_df = documents_df.filter("doc_id >= 500")
    result_df = identify_languages(
        extract_document_evidence(test_df), model, ["doc_id"]
    ).join(test_df, "doc_id")
    assert result_df.filter("kept AND language = lang").count() >= 495


def test_every_document_and_page_gets_a_language(spark, small_lab):
    result_df = queries.corpus_languages(spark, small_lab)
    assert result_df.agg(F.count("doc_id"), F.count("page_id")).first() == (200, 50)
    # The one mismatch is a page whose foreign-language ad is longer than its two-word article.
    assert result_df.filter("language = declared").count() == 49


def test_filter_keeps_requested_languages_and_preserves_columns(spark, two_languages):
    german_rows = [
        (n, generate_text(n, 30, ALPHABETS["de"])) for n in (6, 20, 20, None)
    ]
    german_rows += [(21, generate_text(21, 200_000, ALPHABETS["de"]))]
    rows = [
        *german_rows,
        (22, generate_text(22, 30, ALPHABETS["fr"])),
        (23, "12 + 3"),
        *edge_case_texts(100),
    ]
    df = create_texts_df(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") > 5, "crawl")
    )
    filtered_df = filter_by_language(df, two_languages, wanted=["de"])
    assert filtered_df.columns == df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), german_rows)

    empty_model = fit_language_model(df.withColumn("lang", F.lit(None).cast("string")))
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    assert_same_rows(
        filter_by_language(df, empty_model).select("doc_id", "text"), rows_with_letters
    )


def test_model_identifies_rarest_of_many_languages(spark):
    rows = [(f"l{n:03}", generate_text(n, 20, "abcdef")) for n in range(210)] * 2
    rows.append(("rare", generate_text("rare", 300, "uvwxyz")))
    model = fit_language_model(create_local_df(spark, rows, "lang string, text string"))
    assert model.languages == sorted({lang for lang, _ in rows})
    test_df = create_texts_df(spark, [(1, generate_text("unseen", 30, "uvwxyz"))])
    (log_odds,) = test_df.select(model.evidence("text")["log_odds"]).first()
    assert model.languages[log_odds.index(max(log_odds))] == "rare"
