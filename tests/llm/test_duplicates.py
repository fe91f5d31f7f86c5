"""Duplicate removal compared with brute-force versions on small rows made up
for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from mercato.llm.line_overlaps import common_blocks, largest_common_run, patience_matches, remove_shared_lines
from mercato.llm.near_duplicates import near_duplicate_groups
from mercato.llm import near_vectors
from mercato.llm.linking import candidate_groups
from mercato.llm.near_vectors import near_vector_groups, table_plan
from mercato.llm.repeated_passages import remove_repeated_passages


def components(ids, linked):
    smallest = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    random.seed(3)
    rows = []
    for i in range(40):
        words = [f"w{random.randrange(500)}" for _ in range(random.choice([3, 60, 200]))]
        for copy in range(random.choice([1, 1, 4])):
            edited = list(words)
            for _ in range(random.choice([0, 0, 1, 4]) * copy):
                edited[random.randrange(len(edited))] = f"x{random.randrange(99)}"
            rows.append((len(rows), " ".join(edited)))
    return [*rows, (900, None), (901, ""), (902, " \n"), (903, "ONE two"), (904, "one\tTwo"), (905, "w " * 3000)]


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = {i: shingle_set(text) for i, text in texts}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = components(sets, links)
    found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), percent=85).collect()
    assert {row.doc_id: row.component_id for row in found} == expected
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(s) for i, s in sets.items()}
    assert {row.doc_id: row.n_links for row in found} == {i: sum(i in pair for pair in links) for i in sets}
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_near_duplicates_of_empty_table_and_null_id(spark):
    schema = "doc_id long, text string, keys string, id string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b", "x", "y"), (1, "a b", None, None)], schema)).collect()
    assert all(row.kept and row.n_links == 0 for row in rows)


def test_each_text_of_a_repeated_id_keeps_its_links(spark):
    first, second = (" ".join(f"{letter}{i}" for i in range(100)) for letter in "ab")
    rows = [(1, first), (1, second), (2, first + " end"), (3, second + " end"), (4, "alone")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_near_vectors_equal_brute_force(spark):
    random_numbers = np.random.default_rng(1)
    centres = random_numbers.standard_normal((60, 16))
    vectors = np.repeat(centres, 5, axis=0) + 0.08 * random_numbers.standard_normal((300, 16))
    vectors[7] = vectors[3]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(300), 2) if unit[a] @ unit[b] >= 0.95]
    odd = [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, [None] * 16), (405, [1.0])]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + odd
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.component_id for r in found} == components([i for i, _ in rows], links)
    assert sum(r.n_links for r in found) == 2 * len(links)


def brute_force_cut(rows, size):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - size + 1):
            first[data[at : at + size]] = min(i, first.get(data[at : at + size], i))
    kept = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - size + 1):
            if first[data[at : at + size]] < i:
                gone[at : at + size] = b"\1" * size
        kept[i] = bytes(byte for byte, cut in zip(data, gone, strict=True) if not cut)
    return kept


def test_repeated_passages_equal_brute_force(spark):
    random.seed(5)
    base = ["".join(random.choice("abcd é") for _ in range(400)) for _ in range(8)]
    rows = []
    for i in range(80):
        parts = [random.choice(base)[(s := random.randrange(300)) : s + random.randint(10, 150)] for _ in range(4)]
        rows.append((i, random.choice("xyz").join(parts)))
    rows += [(900, None), (901, ""), (902, "a" * 500), (903, "a" * 300), (904, "a" * 49)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: bytes(row.kept) for row in found} == brute_force_cut(rows, 50)
    assert all(sum(b - a for a, b in row.removed) == row.n_bytes - len(row.kept) for row in found)


def test_patience_matches_rise_in_both_and_match():
    random.seed(2)
    for _ in range(200):
        a, b = ([random.randrange(12) for _ in range(random.randrange(15))] for _ in range(2))
        found = patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:], strict=False))
    assert patience_matches([1, 2, 3], [1, 2, 3]) == [(0, 0), (1, 1), (2, 2)]


def test_shared_lines_go_from_the_later_document(spark):
    long = "a long line that two documents of this test have in common"
    rows = [(1, f"{long}\nb\nfirst"), (2, f"q\n{long}\nb\nsecond"), (3, None), (4, ""), (5, "b"), (None, long)]
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {row.doc_id: row.text for row in found}
    assert texts == {**dict(rows), 2: "q\nsecond"}
    assert {row.doc_id: row.n_lines_removed for row in found}[2] == 2


def test_shared_lines_go_only_from_the_text_that_was_compared(spark):
    lines = [f"line {i} is long enough to be removed as a block of its own" for i in range(9)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["x", *lines])), (2, "short"), (2, "short"), (2, "other\ntext")]
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {"short", "other\ntext"} <= {row.text for row in found} and len(found) == 5


def test_shared_lines_go_however_many_documents_hold_them(spark):
    shared = "a line of sixty characters or so that every document here holds"
    rows = [(i, f"only in {i}\n{shared}\nend of {i}") for i in range(150)] + [(i, shared) for i in range(150, 300)]
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.n_lines_removed for row in found} == {i: int(i > 0) for i in range(300)}


def test_passages_that_stand_twice_are_matched():
    once, twice = [1, 7, 8, 2], [3, 7, 8, 4, 7, 8, 5]
    assert common_blocks(twice, once, [30] * 7, 50) == [1, 2]
    assert common_blocks(once, twice, [30] * 4, 50) == [1, 2]
    assert common_blocks([3, 7, 4, 7, 8, 5], [1, 7, 8, 2, 7, 6], [30] * 6, 50) == [3, 4]


def test_largest_common_run_equals_brute_force():
    random.seed(9)
    for _ in range(500):
        a, b = ([random.randrange(4) for _ in range(random.randrange(12))] for _ in range(2))
        sizes = [random.randrange(5) for _ in a]
        i, j, length = largest_common_run(a, b, sizes)
        assert a[i : i + length] == b[j : j + length]
        runs = [(x, n) for x in range(len(a)) for n in range(len(a) - x + 1) for y in range(len(b)) if a[x : x + n] == b[y : y + n]]
        assert sum(sizes[i : i + length]) == max((sum(sizes[x : x + n]) for x, n in runs), default=0)


def test_isolated_pairs_at_the_threshold_are_linked(spark):
    random_numbers = np.random.default_rng(2)
    a, b = np.linalg.qr(random_numbers.standard_normal((400, 64, 2)))[0].transpose(2, 0, 1)
    vectors = np.concatenate([a, 0.9501 * a + np.sqrt(1 - 0.9501**2) * b])
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sum(row.n_links for row in found) >= 0.99 * 800


def test_shared_lines_are_found_whoever_else_holds_single_ones(spark):
    one, two = "x" * 30, "y" * 30
    rows = [(1, one), (2, two), (5, f"{one}\n{two}"), (9, f"{one}\n{two}")]
    documents = spark.createDataFrame([(*row, "kept", "here before") for row in rows], "doc_id long, text string, id string, n_lines_removed string")
    found = {row.doc_id: (row.text, row.n_lines_removed, row.id) for row in remove_shared_lines(documents).collect()}
    assert found == {**{i: (text, 0, "kept") for i, text in rows[:3]}, 9: ("", 2, "kept")}


def test_shared_lines_equal_the_alignment_of_all_pairs(spark):
    random.seed(4)
    passages = [[f"{k}.{i} " + "z" * random.randrange(40) for i in range(random.randrange(1, 6))] for k in range(12)]
    rows = []
    for i in range(60):
        lines = [line for passage in passages if random.random() < 0.3 for line in [f"own {i}", "", *passage]]
        rows.append((i, "\n".join(lines)))
    expected = {}
    for i, text in rows:
        lines = text.split("\n")
        gone = set()
        for _, other in rows[:i]:
            gone |= set(common_blocks(lines, other.split("\n"), [len(line) for line in lines], 50))
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.text for row in found} == expected
    assert sum(row.n_lines_removed for row in found) > 100


def test_unrelated_vectors_form_no_groups(spark):
    for rows in (2_000, 10_000):
        vectors = np.random.default_rng(rows).standard_normal((rows, 64))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, value array<double>")
        projections, tables = table_plan(rows, 0.95, 0.999)
        keyed = table.mapInArrow(lambda batches, p=projections, t=tables: near_vectors._keys(batches, p, t, 7), "id long, keys array<long>")
        sizes = [row["count"] for row in candidate_groups(keyed).groupBy("group_id").count().collect()]
        assert sum(sizes) < 0.5 * rows and max(sizes) < 30


def test_the_chance_of_meeting_stays_the_same_at_any_size():
    for rows in (1, 10_000, 10**6, 10**9):
        projections, tables = table_plan(rows, 0.95, 0.999)
        assert rows * tables * near_vectors.same_step_probability(2**0.5) ** projections <= near_vectors.CHANCE_MEETINGS
