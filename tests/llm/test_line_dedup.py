"""Tests for the cuckoo filter and the incremental line deduplication index, using synthetic text."""

import random
from collections import defaultdict

import numpy as np
import pytest

from pingloom.llm.cuckoo import CuckooFilter, FilterFullError
from pingloom.llm.definitions import KEPT_LINE_DIGESTS_SQL
from pingloom.llm.line_dedup import LineIndex, LineDedupRule, drop_repeated_lines
from pingloom.llm.queries import kept_line_digests
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    prose,
    make_docs_with_ids,
)

LINE = "twenty code pointś.."


def brute_force_dedup_lines(rows):
    def normalise_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalise_line(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalise_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_cuckoo_filter_removes_only_deleted_keys():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 200_000)
    members = np.append(hashes[:29_000], hashes[:50])
    non_members = hashes[29_000:]
    cuckoo = CuckooFilter.holding(members[:20_000])
    cuckoo.insert(members[20_000:])
    assert (
        cuckoo.contains(members).all() and cuckoo.contains(non_members).mean() < 0.0005
    )
    cuckoo = CuckooFilter(bytes(cuckoo))
    cuckoo.delete(members[:10_000])
    assert (
        cuckoo.contains(members[10_000:]).all()
        and cuckoo.contains(members[50:10_000]).mean() < 0.001
    )
    cuckoo.delete(members[10_000:])
    assert not any(bytes(cuckoo))
    with pytest.raises(FilterFullError):
        CuckooFilter.holding(members[:1]).insert(non_members[:100])


def test_handles_edge_case_rows(spark):
    short_line = LINE[:-1]
    rows = [
        *(
            (1, f"{LINE}\n{short_line}\n\t{LINE.replace('twenty', 'TWENTY')} \r\n"),
            (2, f"{short_line}\n{LINE.upper()}"),
            (3, LINE),
        ),
        *(
            (3, LINE),
            (4, f"{LINE}\n{short_line}\n{LINE}"),
            (5, None),
            (6, ""),
            (None, LINE),
            (0, f"{LINE}\n" * 50_000 + "end"),
        ),
    ]
    docs = add_conflicting_columns(make_docs_with_ids(spark, rows))
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.columns == [*docs.columns, "n_dropped"]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped").collect(),
        [
            *(
                (1, f"{short_line}\n", 4, 2),
                (*rows[1], 2, 0),
                (3, "", 1, 1),
                (3, "", 1, 1),
                (*rows[4], 3, 0),
            ),
            *(
                (5, None, 1, 0),
                (6, "", 1, 0),
                (None, LINE, 1, 0),
                (0, "end", 50_001, 50_000),
            ),
        ],
    )
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_index_reflects_current_documents_after_inserts_and_deletes(
    spark, output, no_broadcast
):
    rng = random.Random(2)
    lines = [prose(seed, 5) for seed in range(400)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=15))) for doc_id in range(120)]

    def assert_matches_reference(index, current_rows, **options):
        assert_same_rows(
            index.deduplicate(
                make_docs_with_ids(spark, current_rows), **options
            ).collect(),
            brute_force_dedup_lines(current_rows),
        )
        n_fingerprints = sum(
            np.count_nonzero(np.frombuffer(row.content, "<u2"))
            for row in index.filters.collect()
        )
        assert n_fingerprints == index.counts.filter("members >= 3").count()

    initial_index = LineIndex.build(
        make_docs_with_ids(spark, rows[:20]),
        LineDedupRule(min_shards=1, keys_per_shard=200),
    )
    overflowed_index = initial_index.insert(make_docs_with_ids(spark, rows[10:60]))
    assert_matches_reference(overflowed_index, rows[:60])
    overflowed_index.insert(make_docs_with_ids(spark, rows[60:])).save(output)
    resharded_index = LineIndex.load(spark, output)
    assert (overflowed_index.shards, resharded_index.shards) == (1, 2)
    index_after_delete = resharded_index.delete(
        make_docs_with_ids(spark, [*rows[50:], (999, None), (None, None)])
    )
    assert_matches_reference(index_after_delete, rows[:50], max_broadcast_bytes=0)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        kept_line_digests(spark, sample_dir), KEPT_LINE_DIGESTS_SQL, sample_dir
    )
