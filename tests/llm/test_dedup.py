import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, replace_words, generate_prose, words
from tests.support import make_df, collect_sorted_tuples
from tidydesk.llm import minhash, simhash
from tidydesk.llm.components import connected_components
from tidydesk.llm.passages import Sketcher
from tidydesk.llm.substring_dedup import remove_repeated_passages
from tidydesk.llm.tables import (
    join_summary,
    deduplicate_by_key,
    row_key,
    aggregate_by_key,
)
from tidydesk.session import default_settings
from tidydesk.sources.scratch import checkpoint_table

DOCS_SCHEMA = "doc_id long, text string"


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while updates := [
        (a, b) for edge in edges for a, b in (edge, edge[::-1]) if labels[b] < labels[a]
    ]:
        for a, b in updates:
            labels[a] = min(labels[a], labels[b])
    return labels


def test_connected_components_of_chains_and_star_across_partitions_and_batches(spark):
    shuffled = random.Random(0).sample(range(1_000, 1_300), 300)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        *((2**63 - 1, -leaf) for leaf in range(1, 300)),
        (5, 5),
    ]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with default_settings(spark, settings):
        components_df = connected_components(
            make_df(spark, "a long, b long", edges).repartition(8)
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("how, expected", [("inner", 5_990), ("left", 6_000)])
def test_skewed_join_keeps_partitions_balanced_without_aqe(spark, how, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(6_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    summary_df = aggregate_by_key(skewed_df, "key", last=F.max("id")).filter(
        "last > 15"
    )
    joined_df = join_summary(skewed_df, summary_df, "key", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(summary_df.select("key", "last"), "key", how)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected and max(partition_sizes) < 1_000


def test_deduplicate_then_join_shuffles_each_side_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keyed_df = make_df(
        session, DOCS_SCHEMA, [(1, "a"), (1, "a"), (1, "b"), (None, None)]
    )
    keyed_df = keyed_df.withColumn("row", row_key("doc_id", "text"))
    joined_df = deduplicate_by_key(keyed_df, "row").join(
        checkpoint_table(keyed_df.select("row").distinct()), "row"
    )
    shuffle_count = (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    )
    assert shuffle_count == 2 and joined_df.count() == 3


def reference_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize("distance, check_bits", [(0, 6), (2, 6), (3, 5)])
def test_hamming_pairs_match_brute_force(spark, distance, check_bits):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    bit_flips = [
        [rng.sample([63, *range(64)], rng.randrange(4)) for _ in range(25)]
        for _ in centres
    ]
    fingerprints = {
        centre ^ sum(1 << bit for bit in set(bits))
        for centre, flips in zip(centres, bit_flips)
        for bits in flips
    }
    signed_df = make_df(
        spark,
        "fingerprint long",
        [value - (value >> 63 << 64) for value in fingerprints],
    )
    actual = [
        tuple(sorted(fingerprint % 2**64 for fingerprint in pair))
        for pair in simhash.find_hamming_pairs(
            signed_df, distance, check_bits
        ).collect()
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]


def test_simhash_dedup_matches_brute_force_and_keeps_one_row_per_group(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "É",
        "é",
        *(replace_words(generate_prose(1, 900), position) for position in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (3, "a  "),
        (3, "another text"),
        (None, "two words"),
        (None, "only here"),
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows).withColumns(
        {"row": F.lit("mine"), "fingerprint": F.lit("mine"), "a.b": F.lit(1)}
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        range(len(rows)),
        [
            (a, b)
            for a, b in combinations(range(len(rows)), 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    expected = [
        (doc_id, f"{fingerprints[i]:016x}", rows[components[i]][0])
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert sorted(
        map(tuple, simhash.near_duplicate_groups(docs).collect()), key=str
    ) == sorted(expected, key=str)

    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        [(*rows[i], "mine", "mine", 1) for i in set(components.values())], key=str
    )
    assert simhash.near_duplicate_groups(docs.limit(0)).isEmpty()


def test_tuned_lsh_bands_match_pairs_at_threshold_but_rarely_dissimilar_pairs():
    banding = minhash.Banding.tuned(0.8, 0.999, 96)
    assert banding == (18, 5)

    def compute_collision_rate(*positions: int) -> float:
        texts = [
            text
            for seed in range(500)
            for text in (
                generate_prose(seed, 94),
                replace_words(generate_prose(seed, 94), *positions),
            )
        ]
        paragraphs = (
            Sketcher(50, 5, banding)
            .sketch(pa.array(texts, pa.binary()))
            .field("paragraphs")
            .flatten()
        )
        buckets = np.array(paragraphs.field("buckets").to_pylist())
        return (buckets[::2] == buckets[1::2]).any(axis=1).mean()

    assert compute_collision_rate(20, 60) > 0.99
    assert compute_collision_rate(*range(4, 90, 7)) < 0.02


def test_jaccard_clusters_match_brute_force_over_candidate_pairs(spark):
    rng = random.Random(2)
    sets = {
        content_id: sorted(
            {
                *range(start, start + 40),
                *rng.sample(range(1_000, 1_300), rng.randrange(7)),
            }
        )
        for content_id, start in enumerate(rng.choices(range(150), k=90))
    }
    buckets = {
        content_id: [elements[0] // 50, 10 + content_id % 3]
        for content_id, elements in sets.items()
    }
    buckets_df = make_df(
        spark,
        "content long, copies long, buckets array<long>",
        [(key, 1, bucket_ids) for key, bucket_ids in buckets.items()],
    )
    elements_df = make_df(spark, "content long, elements array<long>", sets.items())
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if {*buckets[a]} & {*buckets[b]}
        and len({*sets[a]} & {*sets[b]}) / len({*sets[a], *sets[b]}) >= 0.8
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(sets, edges).items()
        if node != root
    ]
    assert (
        collect_sorted_tuples(
            minhash.cluster_by_jaccard(
                minhash.find_bucket_collisions(buckets_df),
                elements_df,
                0.8,
                tile_side=6,
            )
        )
        == expected
        != []
    )


def test_removes_repeated_passages_and_preserves_other_text(spark):
    paragraph = generate_prose(1, 100)
    passage = generate_prose(2, 50)
    short_text = generate_prose(3, 49)
    long_text = generate_prose(4, 60_000)
    near_duplicate = replace_words(paragraph, 30, 70)
    wrapped_passage = "\n".join(
        " ".join(words(2, 50)[start : start + 10]) for start in range(0, 50, 10)
    )
    cases = [
        (
            1,
            f"Title\n{paragraph}\n{generate_prose(5, 80)} {passage} {generate_prose(6, 80)}\n{short_text}",
            None,
        ),
        (2, f"Één\n{paragraph.upper()}\nend", "Één\nend"),
        (3, f"{near_duplicate}\n\nkept", "kept"),
        # Not similar enough to the first paragraph, but transitively connected to it through document 3.
        (4, f"kept\n{replace_words(near_duplicate, 10, 50)}", "kept"),
        (5, replace_words(paragraph, 15, 40, 65, 90, mark="y"), None),
        (
            6,
            f"{generate_prose(7, 200)} {passage} {generate_prose(8, 200)}",
            f"{generate_prose(7, 200)} {generate_prose(8, 200)}",
        ),
        (7, f"é {wrapped_passage}\nnext", "é\nnext"),
        (7, f"é {wrapped_passage}\nnext", "é\nnext"),
        (7, "the same id with another text", None),
        (8, f"{generate_prose(9, 30)} {short_text} {generate_prose(10, 30)}", None),
        (9, long_text, None),
        (10, long_text, ""),
        (11, None, None),
        (12, "", None),
        # This whole line is a near-duplicate of the wrapped passage in document 7; the next one is not.
        (None, f"{passage} tail", ""),
        (None, f"{passage} {generate_prose(11, 30)}", generate_prose(11, 30)),
    ]
    docs = make_df(spark, f"{DOCS_SCHEMA}, cut string", cases[::-1]).withColumns(
        {"row": F.lit(1), "removed_chars": F.lit("old")}
    )
    result = remove_repeated_passages(docs.withColumn("spans", F.col("text"))).collect()
    assert len(result) == len(cases)
    for row in result:
        original = row.spans
        assert row.text == (original if row.cut is None else row.cut), row.doc_id
        offsets = [0, *(offset for span in row.removed_spans for offset in span), None]
        assert "".join(
            (original or "")[start:end]
            for start, end in zip(offsets[::2], offsets[1::2])
        ) == (row.text or "")
        assert row.removed_chars == len(original or "") - len(row.text or "")


def wrap_lines(text: str, *breaks: int) -> str:
    return "\n".join(
        " ".join(text.split()[start:end])
        for start, end in zip((0, *breaks), (*breaks, None))
    )


def test_removes_near_duplicates_spanning_short_lines(spark):
    passage = generate_prose(1, 67)
    other_passage = generate_prose(2, 90)
    cases = [
        (wrap_lines(passage, 31, 57), None),
        (
            f"{wrap_lines(replace_words(passage, 33), 31, 57)}\n{generate_prose(3, 60)}",
            generate_prose(3, 60),
        ),
        (
            f"{generate_prose(4, 60)}\n{wrap_lines(replace_words(passage, 25), 20, 40)}",
            generate_prose(4, 60),
        ),
        (
            f"{wrap_lines(replace_words(generate_prose(1, 57), 28), 31)}\n{generate_prose(5, 40)}",
            generate_prose(5, 40),
        ),
        (f"kept\n{replace_words(passage, 40)}", "kept"),
        # This paragraph is nearly identical with and without its last line, but must not match itself.
        (wrap_lines(other_passage, 44, 88), None),
        (wrap_lines(replace_words(other_passage, 10, 30, 50, 70), 44, 88), None),
        (wrap_lines(generate_prose(1, 49), 31), None),
    ]
    deduped_df = remove_repeated_passages(
        make_df(spark, DOCS_SCHEMA, enumerate(text for text, _ in cases))
    )
    assert [
        text for _, text in collect_sorted_tuples(deduped_df, "doc_id", "text")
    ] == [expected or text for text, expected in cases]


def test_removes_repeats_within_document_and_keeps_first_occurrence(spark):
    prefix = f"{generate_prose(1, 20)} {generate_prose(2, 50)}"
    middle = generate_prose(3, 30)
    suffix = generate_prose(4, 20)
    repeated_case = (
        1,
        f"{prefix} {middle} {generate_prose(2, 50)} {suffix}",
        f"{prefix} {middle} {suffix}",
    )
    cases = [
        repeated_case,
        repeated_case,
        (2, f"{generate_prose(5, 49)} and {generate_prose(5, 49)}", None),
        (3, " ".join([generate_prose(6, 70)] * 3), generate_prose(6, 70)),
        # When a short phrase repeats, the sliding windows overlap their own duplicates.
        (4, " ".join([generate_prose(7, 10)] * 9), None),
        (
            5,
            " ".join([generate_prose(8, 10)] * 30),
            " ".join([generate_prose(8, 10)] * 5),
        ),
        (
            6,
            " ".join([generate_prose(9, 30)] * 4),
            " ".join([generate_prose(9, 30)] * 2),
        ),
    ]
    deduped_df = remove_repeated_passages(
        make_df(spark, DOCS_SCHEMA, [case[:2] for case in cases])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (doc_id, expected or text) for doc_id, text, expected in cases
    ]


def test_removed_windows_and_paragraphs_match_brute_force(spark):
    # Use one word per line and a vocabulary small enough to produce repeats of every length.
    rng = random.Random(3)
    docs = [
        rng.choices(["a", "b", "c"], [8, 3, 1], k=rng.randrange(70)) for _ in range(120)
    ]
    shingles = {
        (doc_id, start, end): {tuple(tokens[i : i + 5]) for i in range(start, end - 4)}
        for doc_id, tokens in enumerate(docs)
        for start in range(0, len(tokens) - 11, 12)
        for end in (start + 12, len(tokens))
        if end - start < 24
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if len(x & y) / len(x | y) >= 0.8
    ]
    spans = [
        span
        for span, root in reference_connected_components(shingles, edges).items()
        if span[:2] != root[:2]
    ]
    expected, seen = [], {}
    for doc_id, tokens in enumerate(docs):
        for start in range(len(tokens) - 11):
            if seen.setdefault(
                tuple(tokens[start : start + 12]), (doc_id, start + 12)
            ) <= (doc_id, start):
                spans.append((doc_id, start, start + 12))
        removed_positions = {
            i
            for span_doc_id, start, end in spans
            if span_doc_id == doc_id
            for i in range(start, end)
        }
        expected.append(
            [word for i, word in enumerate(tokens) if i not in removed_positions]
        )
    deduped_df = remove_repeated_passages(
        make_df(spark, DOCS_SCHEMA, enumerate(map("\n".join, docs))), min_words=12
    )
    assert [
        text.split() for _, text in collect_sorted_tuples(deduped_df, "doc_id", "text")
    ] == expected
