"""Test search operators against a brute-force reference scorer written in plain Python."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from fnmatch import fnmatchcase
from functools import cache
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows_equal, create_df, get_physical_plan, record, rows
from tillstream.operators import joins
from tillstream.operators.overlap import prefilter_overlap_candidates
from tillstream.search import relevance, standing
from tillstream.search.clauses import parse_clauses
from tillstream.search.documents import TEXT_FIELDS, build_product_documents
from tillstream.search.expert import expert_search
from tillstream.search.listed import rank_matches_by_price
from tillstream.search.patterns import find_candidate_tokens
from tillstream.search.relevance import search
from tillstream.search.words import find_phrase_matches
from tillstream.session import session_settings
from tillstream.sources.tables import RECORD_SCHEMA
from tillstream.streaming.indexing import ProductNameIndex

WORDS = ["lamp", "lamb", "clamp", "lamps", "red", "reed", "tea", "чай", "чайник", "x1"]
WILDCARDS = [
    "lam*",
    "*amp",
    "l?mb",
    "*",
    "r*d",
    "чай*",
    "???",
    "no*thing",
    "lamp*",
    "чайн?к",
]
PRICES = [
    None,
    *map(Decimal, ["-1.50", "0", "1.99", "2", "2.49", "2.50", "99999999.99"]),
]
SCHEMA = "doc_id string, name string, category string, description string"


@dataclass
class Clause:
    kind: str
    subject: str | list
    sign: str = ""
    field: str = "name"
    boost: int = 1
    edits: int = 1

    def __str__(self) -> str:
        if self.kind == "group":
            body = f"({' '.join(map(str, self.subject))})"
        elif self.kind == "range":
            body = f"{self.field}:[{' TO '.join(self.subject)}]"
        else:
            text_by_kind = {
                "phrase": f'"{self.subject}"',
                "fuzzy": f"{self.subject}~{self.edits}",
            }
            body = f"{self.field}:{text_by_kind.get(self.kind, self.subject)}".removeprefix(
                "name:"
            )
        return f"{self.sign}{body}^{self.boost}".removesuffix("^1")


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


class Corpus:
    def __init__(self, rng: random.Random):
        def generate_tokens() -> list[str]:
            return rng.choices(WORDS, k=rng.randrange(5))

        self.docs = {
            f"d{n:02}": {field: generate_tokens() for field in TEXT_FIELDS}
            for n in range(60)
        }

    def rows(self) -> list[tuple]:
        return [
            (doc_id, *map(" ".join, doc.values())) for doc_id, doc in self.docs.items()
        ]

    def best(self, clauses: list[Clause], k: int) -> list[tuple]:
        root_clause = Clause("group", clauses)
        scores = {
            doc_id: self.score(root_clause, doc) for doc_id, doc in self.docs.items()
        }
        ranked = sorted(
            (-round(score, 6), doc_id) for doc_id, score in scores.items() if score
        )
        return [
            (rank, doc_id, scores[doc_id])
            for rank, (_, doc_id) in enumerate(ranked[:k], 1)
        ]

    def score(self, clause: Clause, doc: dict) -> float:
        """Return the document's score for the clause, or 0 if it doesn't match."""
        field, tokens = clause.field, doc[clause.field]
        if clause.kind == "group":
            child_scores = [
                (child.sign, self.score(child, doc)) for child in clause.subject
            ]
            is_excluded = any(
                sign == ("-" if score else "+") for sign, score in child_scores
            )
            score = 0 if is_excluded else sum(score for _, score in child_scores)
        elif clause.kind == "range":
            score = float(
                field == "price" and self.is_within(doc["price"], *clause.subject)
            )
        elif clause.kind == "wildcard":
            score = float(any(fnmatchcase(token, clause.subject) for token in tokens))
        elif clause.kind == "fuzzy":
            scores = (
                self.fit(clause, token) * self.bm25([token], field, tokens)
                for token in tokens
            )
            score = max(scores, default=0)
        else:
            score = self.bm25(clause.subject.split(), field, tokens)
        return score * clause.boost

    @staticmethod
    def is_within(price: Decimal | None, low: str, high: str) -> bool:
        lower_bound = Decimal(low.replace("*", "-inf"))
        upper_bound = Decimal(high.replace("*", "inf"))
        return price is not None and lower_bound <= price <= upper_bound

    @staticmethod
    def fit(clause: Clause, token: str) -> float:
        distance = edit_distance(clause.subject, token)
        return (distance <= clause.edits) * (
            1 - distance / max(len(clause.subject), len(token))
        )

    def bm25(self, phrase: list[str], field: str, tokens: list[str]) -> float:
        texts = [doc[field] for doc in self.docs.values() if doc[field]]
        doc_freqs = [sum(token in text for text in texts) for token in phrase]
        idf = sum(math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for n in doc_freqs)
        term_freq = sum(
            tokens[i : i + len(phrase)] == phrase for i in range(len(tokens))
        )
        relative_length = len(tokens) * len(texts) / sum(map(len, texts))
        return (
            idf * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * relative_length))
        )


def random_clauses(rng: random.Random, depth: int) -> list[Clause]:
    def generate_clause(word: str) -> Clause:
        kind = rng.choice(
            ["word"] * 4 + ["phrase", "wildcard", "fuzzy"] + ["group"] * depth
        )
        sign = rng.choice(["", "", "", "+", "-"])
        boost = rng.choice([1, 1, 1, 3])
        if kind == "group":
            return Clause(kind, random_clauses(rng, depth - 1), sign, boost=boost)
        subjects = {
            "phrase": f"{word} {rng.choice(WORDS)}",
            "wildcard": rng.choice(WILDCARDS),
        }
        field = rng.choice(["name"] * 3 + list(TEXT_FIELDS))
        return Clause(
            kind, subjects.get(kind, word), sign, field, boost, rng.randrange(3)
        )

    return [generate_clause(word) for word in rng.sample(WORDS, rng.randint(1, 3))]


def test_random_operator_queries_match_reference_scorer(spark):
    rng = random.Random(5)
    corpus = Corpus(rng)
    clause_trees = (random_clauses(rng, depth=2) for _ in range(200))
    nested_clauses = [
        Clause("word", "tea"),
        Clause("group", [Clause("word", "red", field="category")], "-"),
    ]
    for _ in range(12):
        nested_clauses = [Clause("group", nested_clauses)]
    edge_cases = [
        nested_clauses,
        [Clause("word", "tea", boost=10**6)],
        [Clause("fuzzy", "camp", edits=11)],
    ]
    queries = {
        " ".join(map(str, clauses)): clauses for clauses in (*clause_trees, *edge_cases)
    }
    documents_df = create_df(spark, SCHEMA, corpus.rows())
    result_df = expert_search(
        documents_df, create_df(spark, "query_text string", zip([*queries, None])), k=5
    )
    assert_rows_equal(
        result_df.select("query_text", "rank", "doc_id", "score"),
        [
            (text, *hit)
            for text, clauses in queries.items()
            for hit in corpus.best(clauses, 5)
        ],
    )


def test_expert_search_does_not_broadcast_based_on_file_size(spark):
    products = [(f"d{n}", "red lamp", None, None, Decimal(n)) for n in range(3)]
    documents_df = create_df(spark, f"{SCHEMA}, price decimal(10,2)", products)
    query_texts = ["lam*", "red lamp", '("red lamp" tea) AND price:[0 TO 5]']
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    # Every measured table exceeds the broadcast threshold, even though the files are tiny.
    with (
        patch.object(joins, "_broadcast_threshold", return_value=-1),
        patch.object(DataFrameWriter, "parquet", capture_plan_and_write),
    ):
        result_df = expert_search(
            documents_df, create_df(spark, "query_text string", zip(query_texts))
        )
    assert not any(
        "BroadcastExchange" in plan for plan in (*plans, get_physical_plan(result_df))
    )
    expected = [(text, n + 1, f"d{n}") for text in query_texts for n in range(3)]
    assert_rows_equal(result_df.select("query_text", "rank", "doc_id"), expected)


def test_single_query_ignores_case_operators_and_duplicate_terms(spark):
    corpus = Corpus(random.Random(6))
    result_df = search(create_df(spark, SCHEMA, corpus.rows()), 'ЧАЙ -lamp "чай"')
    expected = corpus.best([Clause("word", "чай"), Clause("word", "lamp")], 10)
    assert_rows_equal(result_df.select("rank", "doc_id", "score"), expected)


def test_index_search_matches_direct_document_search(spark, folder):
    names = enumerate(name for _, name, *_ in Corpus(random.Random(7)).rows())
    records = [record(offset, json.dumps({"name": name})) for offset, name in names]
    index = ProductNameIndex(folder / "postings")
    for overlapping_batch in (records[:-5], records[5:]):
        index.load(create_df(spark, RECORD_SCHEMA, overlapping_batch))
    queries_df = create_df(
        spark, "query_text string", zip(["lamp", "Red чай tea", "nothing", ""])
    )
    documents_df = build_product_documents(
        create_df(spark, RECORD_SCHEMA, records), "name"
    )
    assert_rows_equal(
        index.search(queries_df).drop("source"),
        rows(search(documents_df, queries_df).drop("name")),
    )

    with patch.object(
        standing, "materialize", side_effect=standing.materialize
    ) as materialize_spy:
        index.search("Lamp")
    assert "EqualTo(token,lamp)" in get_physical_plan(
        materialize_spy.call_args_list[0].args[0]
    )


def test_batch_search_does_not_group_all_postings_by_document(spark, folder):
    long_name = " ".join(f"a{n} b{n}" for n in range(20, 30))
    names = [*(f"a{n} b{n}" for n in range(300)), "b7 a7 a7", "c b2 a1", long_name]
    records = [
        record(offset, json.dumps({"name": name})) for offset, name in enumerate(names)
    ]
    records_df = create_df(spark, RECORD_SCHEMA, records)
    index = standing.PersistentIndex(folder)
    index.load(records_df)
    queries_df = create_df(
        spark, "query_text string", zip([*names[:-1], "c b2 unknown"])
    )
    with patch.object(
        relevance, "overlaps", side_effect=relevance.overlaps
    ) as overlaps_spy:
        result_df = index.search(queries_df)
    grouped_doc_ids_df = overlaps_spy.call_args.args[1].select("doc_id")
    assert_rows_equal(grouped_doc_ids_df, [("products+0+301",), ("products+0+302",)])
    expected_df = search(build_product_documents(records_df, "name"), queries_df)
    assert_rows_equal(result_df.drop("source"), rows(expected_df.drop("name")))


@contextmanager
def index_scans() -> Iterator[Counter]:
    """Count scans of each persistent index table in the plans of Parquet writes within the block."""
    scan_counts = Counter()
    original_write = DataFrameWriter.parquet

    def count_scans_and_write(writer: DataFrameWriter, path: str) -> None:
        scan_counts.update(
            re.findall(r"Location: .*?/(\w+)/\d{10}-", get_physical_plan(writer._df))
        )
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", count_scans_and_write):
        yield scan_counts


def test_load_and_search_avoid_redundant_index_scans(spark, folder):
    names = [f"a{n} b{n} c" for n in range(150)]
    records = [
        record(offset, json.dumps({"name": name})) for offset, name in enumerate(names)
    ]
    index = standing.PersistentIndex(folder)
    with index_scans() as load_scans:
        index.load(create_df(spark, RECORD_SCHEMA, records))
    with index_scans() as search_scans:
        index.search(create_df(spark, "query_text string", zip([*names, "a1 b1"])))
    assert (load_scans, search_scans) == (
        {"documents": 1},
        {"postings": 2, "documents": 2},
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_index_handles_edge_case_names_replays_and_empty_batches(
    spark, folder, broadcast_limit
):
    long_text = " ".join(f"w{n}" for n in range(250))
    names = [None, "", "?!", "a a b c", "a b", *["c b a"] * 12, f"a a b {long_text}"]
    records = [
        record(offset, json.dumps({"name": name})) for offset, name in enumerate(names)
    ]
    # Synthetic invalid records: one with a null payload and one with deliberately malformed JSON.
    invalid_records = [record(90, None), record(91, "broken")]
    index = standing.PersistentIndex(folder)
    for batch in ([], records[:3] + invalid_records, records * 2, records):
        index.load(create_df(spark, RECORD_SCHEMA, batch))
    query_texts = [None, "", "a", "a b", "a b unknown", "a b c", "a b c", long_text]
    queries_df = create_df(spark, "query_text string", zip(query_texts))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        result_df = index.search(queries_df)
    expected_df = search(
        build_product_documents(create_df(spark, RECORD_SCHEMA, records), "name"),
        queries_df,
    )
    assert_rows_equal(result_df.drop("source"), rows(expected_df.drop("name")))


def test_overlap_prefilter_retains_long_and_null_token_sets(spark):
    schema = "id string, tokens array<string>"
    queries_df = create_df(
        spark, schema, [(text, list(text)) for text in ("ac", "e", "wxyz")]
    )
    token_sets = [(text, list(text)) for text in ("", "a", "abc", "ae", "mnop", "xz")]
    candidates_df = prefilter_overlap_candidates(
        queries_df,
        create_df(spark, schema, [*token_sets, ("unknown", None)]),
        short_set=3,
    )
    assert_rows_equal(candidates_df.distinct(), zip(["abc", "mnop", "xz", "unknown"]))


def test_interrupted_load_is_not_visible_until_next_load_completes_it(spark, folder):
    index = standing.PersistentIndex(folder)
    first_df, second_df = (
        create_df(spark, RECORD_SCHEMA, [record(n, '{"name":"tea"}')]) for n in (0, 1)
    )
    with patch.object(index._totals, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        index.load(first_df)
    assert index.search("tea").isEmpty()
    index.load(second_df)
    hits_df = index.search("tea").select("doc_id", "score")
    assert_rows_equal(hits_df, [(f"products+0+{n}", math.log(1.2)) for n in (0, 1)])


def test_id_and_price_fields_are_searchable(spark):
    prices = {"P1001": Decimal("4.50"), "p2": Decimal("-4.50"), "p3": None}
    products = [
        (product_id, "tea", None, None, product_id, price)
        for product_id, price in prices.items()
    ]
    documents_df = create_df(
        spark, f"{SCHEMA}, product_id string, price decimal(10,2)", products
    )
    expected = [("id:p1001", "P1001"), ("price:4.5", "P1001"), ("tea -id:p?", "P1001")]
    queries_df = create_df(
        spark, "query_text string", [("price:4.501",), *((q,) for q, _ in expected)]
    )
    assert_rows_equal(
        expert_search(documents_df, queries_df).select("query_text", "doc_id"), expected
    )


def test_price_ranges_combine_with_all_other_clauses(spark):
    rng = random.Random(9)
    corpus = Corpus(rng)
    bounds = [
        "*",
        "-1.5",
        "0",
        "2",
        "2.50",
        "2.499999999999999999999999999999999",
        "9" * 5_000,
    ]

    def generate_range_clauses(depth: int) -> list[Clause]:
        sign = rng.choice(["", "+", "+", "-"])
        field = rng.choice(["price"] * 9 + ["name"])
        range_clause = Clause(
            "range", rng.choices(bounds, k=2), sign, field, rng.choice([1, 3])
        )
        nested_clauses = (
            [
                Clause(
                    "group",
                    generate_range_clauses(depth - 1),
                    rng.choice(["", "+", "-"]),
                )
            ]
            if depth
            else []
        )
        return [
            range_clause,
            *nested_clauses,
            *rng.choice([[], random_clauses(rng, 0)]),
        ]

    clause_trees = (generate_range_clauses(rng.randrange(2)) for _ in range(150))
    queries = {" ".join(map(str, clauses)): clauses for clauses in clause_trees}
    products = [(*row, rng.choice(PRICES)) for row in corpus.rows()]
    for doc_id, *_, price in products:
        corpus.docs[doc_id]["price"] = price
    documents_df = create_df(spark, f"{SCHEMA}, price decimal(10,2)", products)
    result_df = expert_search(
        documents_df, create_df(spark, "query_text string", zip(queries)), k=5
    )
    assert_rows_equal(
        result_df.select("query_text", "rank", "doc_id", "score"),
        [
            (text, *hit)
            for text, clauses in queries.items()
            for hit in corpus.best(clauses, 5)
        ],
    )


def test_overlapping_ranges_do_not_duplicate_documents(spark):
    ranges = [("range", "price", f"{cents} 100000", 0) for cents in range(200)]
    products = [(f"d{n}", Decimal(n)) for n in range(300)]
    ranked_matches = rank_matches_by_price(
        create_df(spark, "kind string, field string, text string, edits int", ranges),
        create_df(spark, "doc_id string, price decimal(10,2)", products),
    )
    assert (ranked_matches.runs.count(), ranked_matches.places.count()) == (200, 300)


@pytest.mark.parametrize("count", [100, 400])
def test_pattern_candidate_count_scales_linearly(spark, count):
    unique_chars = [chr(0x4E00 + n) for n in range(count)]
    tokens = [
        ("name", token)
        for char in unique_chars
        for token in (f"abcd{char}", f"{char}ab")
    ]
    wildcards = ["???", "?????", "?" * 9, *(f"???d{char}" for char in unique_chars)]
    patterns = [
        *(("wildcard", "name", text, 0) for text in wildcards),
        ("fuzzy", "name", "xy", 2),
    ]
    candidates_df = find_candidate_tokens(
        create_df(spark, "kind string, field string, text string, edits int", patterns),
        create_df(spark, "field string, token string", tokens),
    )
    assert candidates_df.count() == 3 * count


def test_phrases_of_any_length_match_at_every_position(spark):
    rng = random.Random(8)
    names = [rng.choices("ab", k=length) for length in (0, 1, 2, 5, 9, 3_000)]
    phrases = {tuple(rng.choices("ab", k=length)) for length in [*range(1, 12)] * 3}
    phrase_queries = {'"' + " ".join(phrase) + '"': list(phrase) for phrase in phrases}
    expected = []
    for text, phrase in phrase_queries.items():
        for doc_id, name in enumerate(names):
            start_positions = [
                i for i in range(len(name)) if name[i : i + len(phrase)] == phrase
            ]
            if start_positions:
                expected.append(
                    (text, str(doc_id), None, len(start_positions), start_positions[0])
                )
    document_rows = [
        (str(doc_id), None, ", ".join(name)) for doc_id, name in enumerate(names)
    ]
    documents_df = create_df(
        spark, "doc_id string, product_id string, name string", document_rows
    )
    assert_rows_equal(
        find_phrase_matches(
            documents_df, create_df(spark, "query_text string", zip(phrase_queries))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "same_as"),
    [
        ("a AND b", "+a +b"),
        ("a && b || c", "+a +b c"),
        ("a OR b", "a b"),
        ("a AND NOT b", "+a -b"),
        ("a !b", "a -b"),
        ("category:(a b)", "category:(category:a category:b)"),
        ("lamp~ lanterns~ tea~001", "lamp~1 lanterns~2 tea~1"),
        ('a "b', "a b"),
        ("a ) (b", "a (b)"),
        ("^ ~", ""),
    ],
)
def test_equivalent_queries_parse_to_same_clauses(query, same_as):
    assert parse_clauses(query, "name") == parse_clauses(same_as, "name")


def test_hyphens_and_keywords_inside_words_are_not_parsed_as_operators():
    clauses = parse_clauses("wi-fi ANDROID NOTE", "name")
    assert [clause["text"] for clause in clauses] == ["wi-fi", "ANDROID", "NOTE"]
    assert {clause["role"] for clause in clauses} == {"optional"}
