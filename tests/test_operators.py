"""Test generic operators against brute-force results, covering skew and large-table code paths."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id

from slotcast.operators import admission, graphs, intervals, joins, ordering, search
from slotcast.operators.paging import (
    PageRequests,
    summarize_page_buckets,
    page_count,
    assign_page_buckets,
)
from tests.one_by_one import RecorderSchedule
from tests.support import parse_time, get_physical_plan, table, collect_tuples

INTERVAL_SCHEMA = "start_utc timestamp_ntz, end_utc timestamp_ntz"


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def generate_random_intervals(rng: random.Random, count: int, days: int) -> list[tuple]:
    starts = [
        parse_time("04-05 00:00") + timedelta(hours=rng.randrange(24 * days))
        for _ in range(count)
    ]
    return [
        (start, start + timedelta(hours=rng.choice([1, 1, 2, 3, 9, 24, 60])))
        for start in starts
    ]


def get_max_partition_fraction(df) -> float:
    sizes = Counter(collect_tuples(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


@pytest.mark.usefixtures("nothing_fits_broadcast", "many_partitions")
class TestHotKeys:
    @pytest.fixture
    def facts(self, spark):
        key_expr = "CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 0 END AS key"
        return spark.range(20_000).selectExpr(key_expr, "id AS fact")

    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    def test_lookup_join_matches_plain_join_and_avoids_skew(self, spark, facts, how):
        lookup_df = spark.range(0, 20_000, 10).selectExpr(
            "id AS key", "string(id) AS name"
        )
        result = joins.lookup_join(facts, lookup_df, "key", how)
        assert collect_tuples(result) == collect_tuples(
            facts.join(lookup_df, "key", how)
        )
        assert get_max_partition_fraction(result) < 0.4

    def test_many_to_many_join_handles_skew_on_either_side(self, spark):
        left = spark.range(3003).selectExpr(
            "IF(id < 3, 'few', 'many') AS key", "id AS one"
        )
        right = spark.range(3003).selectExpr(
            "IF(id < 3, 'many', 'few') AS key", "id AS other"
        )
        result = joins.many_to_many_join(left, right, "key")
        assert collect_tuples(result) == collect_tuples(left.join(right, "key"))
        assert get_max_partition_fraction(result) < 0.4

    def test_chained_lookup_joins_compute_input_once(self, spark, facts):
        n_computed = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                n_computed.add(len(batch))
                yield batch

        df = facts.mapInArrow(count_rows, facts.schema)
        for name in ("first", "second", "third"):
            df = joins.lookup_join(
                df, spark.range(9).selectExpr("id AS key", f"id {name}"), "key"
            )
        assert df.count() == n_computed.value == 20_000

    def test_rows_are_numbered_across_ranges(self, facts):
        facts = facts.filter("fact < 2000")
        numbered_rows = collect_tuples(
            ordering.number_rows(facts, ["key"], [desc("fact")])
        )
        totals = Counter(key for key, *_ in numbered_rows)
        seen = Counter()
        for key, _, position, total in reversed(numbered_rows):
            seen[key] += 1
            assert (position, total) == (seen[key], totals[key])

    def test_running_aggregates_accumulate_across_blocks(self, facts):
        result = ordering.with_preceding_aggregates(
            facts.filter("fact < 600"),
            ["key"],
            block=floor(col("fact") / 50),
            order=["fact"],
            sums={"sum": col("fact")},
            maxima={"max": col("fact") % 170},
        )
        rows = collect_tuples(result)
        for key, fact, running_sum, running_max in rows:
            preceding = [
                value for row_key, value, *_ in rows if row_key == key and value < fact
            ]
            assert (running_sum, running_max) == (
                sum(preceding),
                max((n % 170 for n in preceding), default=None),
            )


def test_small_table_is_not_broadcast_after_explode(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    exploded_df = spark.range(100).selectExpr(
        "id AS key", "explode(array_repeat(1, 1000)) AS n"
    )
    large_df = spark.range(100_000).toDF("key")
    assert not joins.fits_broadcast(exploded_df)
    for joined_df in (
        joins.many_to_many_join(large_df, exploded_df, "key"),
        joins.lookup_join(large_df, exploded_df, "key"),
    ):
        assert "SortMergeJoin" in get_physical_plan(joined_df)


class TestIntervals:
    @pytest.fixture
    def spans(self):
        rng = random.Random(1)
        return [
            (rng.choice("aaab"), *span)
            for span in generate_random_intervals(rng, 150, days=20)
        ]

    @pytest.mark.parametrize("crowded_from", [4, intervals.SKEW_THRESHOLD])
    def test_overlap_pairs_and_counts_match_brute_force(
        self, spark, spans, crowded_from
    ):
        left_rows, right_rows = spans[:70], spans[60:]
        expected_pairs = [
            a + b[1:]
            for a in left_rows
            for b in right_rows
            if a[0] == b[0] and a[1] < b[2] and b[1] < a[2]
        ]
        left, right = (
            table(spark, f"key string, {INTERVAL_SCHEMA}", rows)
            for rows in (left_rows, right_rows)
        )

        right_span_cols = ("begins", "ends")
        joined_df = intervals.overlap_join(
            left,
            right.toDF("key", *right_span_cols),
            ["key"],
            intervals.UTC_SPAN,
            right_span_cols,
            crowded_from,
        )
        assert collect_tuples(joined_df) == sorted(expected_pairs)
        pair_counts = Counter(pair[:3] for pair in expected_pairs)
        expected_counts = sorted(
            (*row, pair_counts[row] // left_rows.count(row)) for row in set(left_rows)
        )
        assert (
            collect_tuples(intervals.count_overlaps(left, right, ["key"]))
            == expected_counts
        )

    def test_overlap_join_avoids_cross_product_on_skewed_day(self, spark):
        def make_intervals_df(hour: int, *columns: str):
            start_expr = f"timestampadd(HOUR, IF(id = 0, 20, {hour}), TIMESTAMP_NTZ '2024-04-09')"
            df = spark.range(200_000).selectExpr(
                "'hot'", "id", start_expr, f"{start_expr} + INTERVAL 1 HOUR"
            )
            return df.toDF("key", *columns)

        left = make_intervals_df(9, "one", *intervals.UTC_SPAN)
        right = make_intervals_df(10, "other", "begins", "ends")
        pairs = intervals.overlap_join(
            left, right, ["key"], intervals.UTC_SPAN, ("begins", "ends")
        )
        assert collect_tuples(pairs, "one", "other") == [(0, 0)]

    def test_overlap_duration_is_not_double_counted(self, spark, spans):
        def hourly_buckets(key, start, end):
            return [
                (key, start + timedelta(hours=n))
                for n in range((end - start) // timedelta(hours=1))
            ]

        active_counts = Counter(
            hour for span in spans for hour in hourly_buckets(*span)
        )
        result = intervals.count_mutual_overlaps(
            table(spark, f"key string, {INTERVAL_SCHEMA}", spans), ["key"]
        )
        for *span, _, overlap_seconds in collect_tuples(result):
            assert overlap_seconds == 3600 * sum(
                active_counts[hour] > 1 for hour in hourly_buckets(*span)
            )


class TestAdmission:
    @staticmethod
    def admitted(requests: list[tuple]) -> list[tuple]:
        schedule, accepted = RecorderSchedule(), []
        for priority, *request in requests:
            if not schedule.holders(*request):
                schedule.book(priority, *request)
                accepted.append((priority,))
        return sorted(accepted)

    def test_rejected_request_does_not_block_later_requests(self, spark):
        spans = [("09:00", "10:00"), ("09:30", "11:00"), ("10:00", "12:00")]
        rows = [
            (n, "r", parse_time(f"04-09 {start}"), parse_time(f"04-09 {end}"))
            for n, (start, end) in enumerate(spans)
        ]
        requests = table(spark, f"turn int, resource string, {INTERVAL_SCHEMA}", rows)
        assert collect_tuples(
            admission.admit_in_start_order(requests, "resource", ["turn"])
        ) == [
            (0,),
            (2,),
        ]

    def test_start_order_is_preserved_across_day_boundaries(self, spark):
        rng = random.Random(2)
        spans = sorted(
            generate_random_intervals(rng, 3000, days=40), key=lambda span: span[0]
        )
        rows = [
            (n, rng.choice("aaaaaabbcdefgh"), *span) for n, span in enumerate(spans)
        ]
        requests = table(spark, f"turn int, resource string, {INTERVAL_SCHEMA}", rows)
        admitted_df = admission.admit_in_start_order(requests, "resource", ["turn"])
        assert collect_tuples(admitted_df) == self.admitted(rows)

    def test_priority_order_handles_queue_overflow(self, spark):
        rng = random.Random(3)
        rows = [
            (
                n,
                sorted(set(rng.choices("aaaabcdefg", k=rng.choice([1, 1, 2, 3])))),
                *span,
            )
            for n, span in enumerate(generate_random_intervals(rng, 900, days=12))
        ]
        requests = table(
            spark, f"turn int, resources array<string>, {INTERVAL_SCHEMA}", rows
        )
        assert collect_tuples(
            admission.admit_in_priority_order(requests, queue_length=40)
        ) == self.admitted(rows)

    def test_released_booking_does_not_block_later_requests(self, spark):
        span = (parse_time("04-09 09:00"), parse_time("04-09 10:00"))
        rows = [
            (n, ["r"], *span, n, held_until)
            for n, held_until in enumerate([2, 9, 3, 9, 9])
        ]
        schema = f"turn int, resources array<string>, {INTERVAL_SCHEMA}, held_from int, held_until int"
        assert collect_tuples(
            admission.admit_in_priority_order(table(spark, schema, rows), 2)
        ) == [(0,), (2,), (3,)]

    def test_resolves_long_conflict_chain_across_resources(self, spark):
        span = (parse_time("04-09 09:00"), parse_time("04-09 10:00"))
        rows = [(n, [f"{n:04d}", f"{n + 1:04d}"], *span) for n in range(1500)]
        requests = table(
            spark, f"turn int, resources array<string>, {INTERVAL_SCHEMA}", rows
        )
        assert collect_tuples(admission.admit_in_priority_order(requests)) == [
            (n,) for n in range(0, 1500, 2)
        ]


class TestGraphs:
    PARENTS = (
        {0: None, 100: 999, 200: 200, 300: 306}
        | {n: n - 1 for n in (*range(1, 20), 101, 102, 201, *range(301, 318))}
        | dict.fromkeys(range(400, 410), 5)
    )

    def chain(self, node: int) -> list[int]:
        visited = []
        while node in self.PARENTS and node not in visited:
            visited.append(node)
            node = self.PARENTS[node]
        return visited

    @pytest.fixture
    def nodes(self, spark):
        return table(spark, "node int, parent int", self.PARENTS.items())

    def test_find_roots_detects_roots_orphans_and_cycles(
        self, nodes, nothing_fits_broadcast
    ):
        rows = collect_tuples(graphs.find_roots(nodes), "node", "status", "depth")
        assert len(rows) == len(self.PARENTS)
        for node, status, depth in rows:
            last_parent = self.PARENTS[self.chain(node)[-1]]
            assert status == {None: "rooted", 999: "orphaned"}.get(
                last_parent, "looped"
            )
            assert status != "rooted" or depth == len(self.chain(node)) - 1

    def test_subtree_totals_count_each_node_once(self, nodes):
        metrics_df = nodes.withColumns({"size": lit(1), "largest": col("node")})
        subtrees = {
            root: [n for n in self.PARENTS if root in self.chain(n)]
            for root in self.PARENTS
        }
        expected = sorted(
            (root, len(subtree), max(subtree)) for root, subtree in subtrees.items()
        )
        assert (
            collect_tuples(graphs.subtree_totals(metrics_df, ["size"], ["largest"]))
            == expected
        )

    def test_connected_components_separates_path_and_star_graphs(self, spark):
        path = random.Random(4).sample(range(60), 60)
        edges = [
            *zip(path, path[1:]),
            *((199, n) for n in range(100, 199)),
            (7, 7),
            (500, 500),
        ]
        components = graphs.connected_components(
            table(spark, "one int, other int", edges)
        )
        assert collect_tuples(components) == [
            (n, n // 100 * 100) for n in (*range(1, 60), *range(101, 200))
        ]


class TestSearch:
    @staticmethod
    def words(seed: int, count: int, longest: int) -> list[str]:
        rng = random.Random(seed)
        alphabet = "aaab%\N{GRINNING FACE}"
        return sorted(
            {
                "".join(rng.choices(alphabet, k=rng.randint(1, longest)))
                for _ in range(count)
            }
        )

    def run(self, spark, operator, terms, texts):
        return collect_tuples(
            operator(
                table(spark, "term string", zip(terms)),
                table(spark, "text string", zip(texts)),
            )
        )

    def test_substring_join_matches_terms_of_any_length(self, spark):
        texts = self.words(5, 150, longest=40)
        terms = sorted(
            {*self.words(6, 60, longest=12), *(text[3:20] for text in texts[::5])}
            - {""}
        )
        expected = [(term, text) for term in terms for text in texts if term in text]
        assert self.run(spark, search.substring_join, terms, texts) == expected

    def test_one_edit_join_measures_edit_distance_in_code_points(self, spark):
        def deletion_variants(word):
            return [word[:n] + word[n + 1 :] for n in range(len(word))]

        def is_one_edit_apart(left, right):
            if len(left) == len(right):
                return sum(a != b for a, b in zip(left, right)) == 1
            return left in deletion_variants(right) or right in deletion_variants(left)

        terms = self.words(7, 60, longest=5)
        texts = self.words(8, 60, longest=5)
        expected = [
            (term, text)
            for term in terms
            for text in texts
            if is_one_edit_apart(term, text)
        ]
        assert self.run(spark, search.one_edit_join, terms, texts) == expected


class TestPaging:
    def test_page_count_rounds_up(self, spark):
        totals = table(spark, "total long", [(0,), (25,), (26,)])
        assert collect_tuples(totals.select(page_count("total"))) == [(0,), (1,), (2,)]

    def test_paginates_at_large_offsets(self, spark):
        page_params = [
            (1, "deep", 700, 2),
            (2, "deep", 0, 1),
            (3, "shallow", 1, 1),
            (4, "deep", 2**31 - 1, 9),
        ]
        calls = [
            {
                "call_id": call_id,
                "text": text,
                "listing": {"page_number": page, "page_size": size},
            }
            for call_id, text, page, size in page_params
        ]
        requests = PageRequests(table(spark, "service_calls", calls), [col("text")])
        items = spark.range(1, 1402).selectExpr(
            "id", "explode(array('deep', 'shallow')) AS text"
        )
        bucketed_items = assign_page_buckets(
            items, ["id"], [desc("id"), "text"], ["text"]
        )
        bucket_stats = summarize_page_buckets(bucketed_items)
        search_buckets = requests.searches.join(bucket_stats, "text").withColumn(
            "takes_all", lit(True)
        )
        pruning_check = "assert_true(depth > 64 OR id > 1401 - 64) IS NULL"
        pages = requests.answer(
            search_buckets, bucketed_items, "id", lambda df: df.filter(pruning_check)
        )
        assert collect_tuples(pages) == [
            (1, 1, 1401, 1401),
            (2, 1401, 1, 1401),
            (3, 1400, 2, 1401),
        ]
