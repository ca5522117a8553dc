"""Leaked test items: edits within and beyond the limit, the alignment against a plain table, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from sentinela.llm.decontamination import alignment_score, drop_leaked, leaked_items, stretches


def full_table_score(item, passage):
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 2)
    return table.max()


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(5)
    for _ in range(60):
        item, passage = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(0, 25))
        assert alignment_score(item, passage) == full_table_score(item, passage)


def test_every_stretch_holds_a_seed():
    for words in range(5, 400):
        cuts, size = stretches(words, 0.8)
        assert size >= 2 and np.diff(cuts).min() >= size
        assert size == 5 or words < 15
        cuts, size = stretches(words, 0.6)
        assert size >= 2 and np.diff(cuts).min() >= size


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(2)
    make = lambda n: [f"w{k}" for k in rng.integers(0, 3000, n)]
    items = [make(40), make(17), make(59), make(8)]
    docs = [(0, " ".join(make(300)))]

    def plant(item, edits):
        words = list(item)
        for at in sorted(rng.choice(np.arange(1, len(item) - 1), edits, replace=False), reverse=True):
            kind = rng.integers(3)
            words[at : at + 1] = [["new"], [], [words[at], "more"]][kind]
        docs.append((len(docs), " ".join(make(200) + words + make(200))))

    for _ in range(10):
        plant(items[0], 8)  # scores 0.6
        plant(items[2], 5)
        plant(items[1], 3)
    docs.append((len(docs), " ".join(make(90) + items[0][5:35] + make(90))))
    clean_from = len(docs)
    for _ in range(5):
        plant(items[0], 16)
    docs.append((len(docs), " ".join(make(90) + items[3][:6] + make(90))))
    docs.append((len(docs), " ".join(items[1][:9])))
    noisy = len(docs)
    docs += [(noisy, "!! ".join(items[3]).upper()), (None, " ".join(items[3])), (noisy, "another text"), (noisy + 1, None), (noisy + 2, ""), (noisy + 3, "w1 " * 100_000)]
    docs += [docs[1]]
    texts = [" ".join(i) for i in items]
    return (
        spark.createDataFrame([(d, t, 1.0, 7) for d, t in docs], "doc_id long, text string, score double, key int"),
        spark.createDataFrame([*enumerate(texts), (1, texts[1]), (9, None), (10, ""), (11, "w1")], "item_id long, text string"),
        clean_from, noisy,
    )


def test_edited_copies_are_found_and_clean_texts_left_alone(tables):
    docs, benchmark, clean_from, noisy = tables
    found = [(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()]
    expected = [(d, (0, 2, 1)[(d - 1) % 3]) for d in range(1, clean_from)] + [(noisy, 3), (None, 3)]
    assert sorted(found, key=str) == sorted(expected, key=str)

    kept = drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == [0, *range(clean_from, noisy + 4)]


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Name the red planet", "水的沸点在标准大气压下是多少度？", "เมืองหลวงของประเทศไทยคืออะไร", "東京", "Photosynthesis", "空"]
    docs = [
        "Quiz: name the RED planet! Then go on.", "Name the big red planet", "已知。水的沸点在标准大气压下是多少度?答案是一百。", "请问水的沸点在普通大气压下是多少度",
        "ถาม เมืองหลวงของประเทศไทยคืออะไร ตอบ", "私は東京に住む", "京東", "Plants live by photosynthesis.", "photosynthesis.", "水的颜色",
    ]
    found = leaked_items(
        spark.createDataFrame([*enumerate(docs)], "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (2, 1), (3, 1), (4, 2), (5, 3), (8, 4)]


def test_empty_tables(tables):
    docs, benchmark, *_ = tables
    assert leaked_items(docs.limit(0), benchmark).count() == 0
    assert drop_leaked(docs, benchmark.limit(0)).count() == docs.count()


def test_mentioning_a_short_item_does_not_remove_a_document(spark):
    items = spark.createDataFrame([(1, "東京"), (2, "Name the red planet"), (3, "Which river flows through the old town of Prague?")], "item_id long, text string")
    texts = [
        "私は東京に住む。明日は休みです。", "東京。", "Name the red planet!", "Name the red planet, she said, and waited for a while.",
        "He asked: which river flows through the old town of Prague? Nobody in the whole long room knew it at all, so he went on.", None, "",
    ]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in leaked_items(docs, items).collect()} == {0, 1, 2, 3, 4}
    assert sorted(r.doc_id for r in drop_leaked(docs, items).collect()) == [0, 3, 5, 6]
