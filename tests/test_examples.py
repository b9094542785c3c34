"""Small hand-built inputs with values worked out from the definitions."""

import pytest
from pyspark.sql import functions as F

from actlens.functions.scalar import binary_label, three_class_label
from actlens.operators import clustering as cl
from actlens.operators import features as fe
from actlens.operators import graph as g
from actlens.operators import installs as inst
from actlens.operators import logs
from actlens.operators import recommend as rec
from actlens.operators import models as mdl
from actlens.sources import text as readers

BASKETS = {("2024-01-01", "u1"): "ab", ("2024-01-01", "u2"): "ac", ("2024-01-01", "u3"): "abc",
           ("2024-01-02", "u1"): "abc", ("2024-01-02", "u2"): "a", ("2024-01-02", "u4"): "bd"}


@pytest.fixture()
def installs(spark):
    rows = [(d, u, i) for (d, u), items in BASKETS.items() for i in items]
    df = spark.createDataFrame(rows, "d STRING, user_id STRING, package STRING")
    return df.select(F.col("d").cast("date").alias("report_date"), "user_id", "package")


def test_install_counts(installs):
    assert installs.count() == 13
    assert installs.select("user_id").distinct().count() == 4
    assert inst.distinct_dates(installs).count() == 2
    assert inst.basket_count(installs) == 6


def test_new_install_lists(installs):
    got = {r["user_id"]: r["items"] for r in
           inst.new_install_lists(installs, "2024-01-01", "2024-01-02").collect()}
    assert got == {"u1": "c", "u4": "b,d"}


def test_new_install_lists_keep_repeats(spark):
    # a package reported twice on the later date appears twice in the list
    df = spark.createDataFrame(
        [("2024-01-02", "u1", "b"), ("2024-01-02", "u1", "b"), ("2024-01-02", "u1", "a"),
         ("2024-01-01", "u1", "a"), ("2024-01-02", None, "z")],
        "d STRING, user_id STRING, package STRING").selectExpr(
        "CAST(d AS DATE) AS report_date", "user_id", "package")
    got = inst.new_install_lists(df, "2024-01-01", "2024-01-02").collect()
    assert [(r["user_id"], r["items"]) for r in got] == [("u1", "b,b")]


def test_top_items_breaks_ties_by_name(installs):
    got = [(r["package"], r["cnt"], r["rank"]) for r in
           inst.top_items(installs, "2024-01-01", 2).orderBy("rank").collect()]
    assert got == [("a", 3, 1), ("b", 2, 2)]


def test_item_indexes(installs):
    idx = {r["package"]: r["idx"] for r in fe.item_index(installs, "2024-01-01").collect()}
    assert idx == {"a": 0, "b": 1, "c": 2}
    order = [F.col("user_id").asc(), F.col("package").asc()]
    last = {r["package"]: r["idx"] for r in
            fe.last_position_index(installs, order, "2024-01-01").collect()}
    assert last == {"a": 4, "b": 5, "c": 6}


def test_multi_hot(installs):
    index = fe.item_index(installs, "2024-01-01")
    got = {r["user_id"]: (r["size"], r["indices"]) for r in
           fe.multi_hot(installs, index, "2024-01-01").collect()}
    assert got == {"u1": (3, [0, 1]), "u2": (3, [0, 2]), "u3": (3, [0, 1, 2])}


@pytest.mark.parametrize("double,expected", [
    (True, {("b", "a"): (1.0, 1.5, 1.2), ("c", "a"): (1.0, 2.0, 1.2),
            ("c", "b"): (0.666667, 1.333333, 1.0)}),
    (False, {("b", "a"): (0.5, 0.75, 0.6), ("c", "a"): (0.5, 1.0, 0.6),
             ("c", "b"): (0.333333, 0.666667, 0.5)}),
])
def test_association_rules(installs, double, expected):
    rules = inst.association_rules(installs, "2024-01-01", 100, 0.0, 0.0, double_count=double)
    got = {(r["item1"], r["item2"]): tuple(round(v, 6) for v in (r["support"], r["conf1"], r["conf2"]))
           for r in rules.collect()}
    assert got == expected


def test_pair_counts_multiply_repeated_rows(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "u1", "a"), ("2024-01-01", "u1", "a"), ("2024-01-01", "u1", "b"),
         ("2024-01-01", "u1", None), ("2024-01-01", None, "a")],
        "d STRING, user_id STRING, package STRING").selectExpr(
        "CAST(d AS DATE) AS report_date", "user_id", "package")
    got = [(r["item1"], r["item2"], r["cnt"]) for r in inst.pair_counts(df).collect()]
    assert got == [("b", "a", 4)]


RATINGS = [("u1", "a", 5.0), ("u1", "b", 3.0), ("u2", "a", 4.0), ("u2", "c", 2.0),
           ("u3", "a", 1.0), ("u3", "b", 2.0), ("u3", "c", 4.0), ("u4", "b", 5.0)]


@pytest.fixture()
def prefs(spark):
    return spark.createDataFrame(RATINGS, "user_id STRING, item_id STRING, pref DOUBLE")


@pytest.mark.parametrize("method,expected", [
    ("cooccurrence", {"ab": 0.666667, "ac": 0.816497, "bc": 0.408248}),
    ("cosine", {"ab": 0.425532, "ac": 0.414039, "bc": 0.290191}),
    ("euclidean", {"ab": 0.618034, "ac": 0.434259, "bc": 0.333333}),
])
def test_similarities(prefs, method, expected):
    sim = {(r["item1"], r["item2"]): round(r["similarity"], 6)
           for r in rec.item_similarity(prefs, method).collect()}
    for pair, value in expected.items():
        assert sim[(pair[0], pair[1])] == value
        assert sim[(pair[1], pair[0])] == value
    assert len(sim) == 6


def test_recommend_all_and_top_n(prefs):
    sim = rec.cooccurrence_similarity(prefs)
    got = [(r["user_id"], r["item_id"], round(r["score"], 6))
           for r in rec.recommend_all(sim, prefs).collect()]
    assert got == [("u1", "c", 5.307228), ("u2", "b", 3.483163),
                   ("u4", "c", 2.041241), ("u4", "a", 3.333333)]
    top = {(r["user_id"], r["item_id"]) for r in rec.recommend_top_n(sim, prefs, 1).collect()}
    assert top == {("u1", "c"), ("u2", "b"), ("u4", "a")}


LOG_LINES = [
    '10.0.0.1 - - [05/Jan/2024:10:00:00 -0400] "GET / HTTP/1.1" 200 900 shop.example "-" "Alpha/1.0 (X)" "-"',
    '10.0.0.1 - - [05/Jan/2024:10:00:01 -0400] "GET /a.css HTTP/1.1" 404 10 shop.example "-" "Alpha/1.0 (X)" "-"',
    '10.0.0.2 - - [05/Jan/2024:10:00:04 -0400] "GET /a.css HTTP/1.1" 200 512 shop.example  "http://shop.example/" "Beta/2.0 (Y)" "-"',
    '10.0.0.3 - - [05/Jan/2024:10:00:05 +0000] "get /b HTTP/1.1" 304 - shop.example "-" "-" "-"',
    '10.0.0.4 - - [05/Jan/2024:10:00:06 +0000] "GET /c HTTP/1.1" 200 5 shop.ex',
    '',
    None,
]


@pytest.fixture()
def log_lines(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(LOG_LINES)], "n INT, value STRING")


def test_positional_fields(log_lines):
    got = [(r["ip"], r["url"], r["browser"]) for r in
           logs.log_fields(log_lines, keep=("n",)).orderBy("n").collect()]
    assert [b for _, _, b in got[:3]] == ['"Alpha/1.0', '"Alpha/1.0', '"http://shop.example/"']
    assert len(got) == 4


def test_parser(log_lines):
    rows = {r["ip"]: r for r in logs.parse_access_log(log_lines).collect()}
    assert set(rows) == {"10.0.0.1", "10.0.0.2", "10.0.0.3"}
    third = rows["10.0.0.2"]
    assert str(third["ts"]) == "2024-01-05 14:00:04"
    assert third["browser"] == "Beta/2.0" and third["referrer"] == "http://shop.example/"
    assert rows["10.0.0.3"]["bytes"] is None and rows["10.0.0.3"]["method"] == "get"
    assert rows["10.0.0.3"]["browser"] == "-"


def test_ip_regions(spark):
    ranges = spark.createDataFrame(
        [(167772160, 167837695, "10.0.0.0/16", "low"), (167837696, 184549375, "10.1.0.0-", "wide")],
        "range_start BIGINT, range_end BIGINT, cidr STRING, region STRING")
    ips = spark.createDataFrame([("10.0.0.1",), ("10.1.2.3",), ("10.200.0.1",), ("11.0.0.1",),
                                 ("999.1.1.1",), ("x",), (None,)], "ip STRING")
    got = {r["ip"]: r["region"] for r in logs.ip_region(ips, ranges).collect()}
    assert got == {"10.0.0.1": "low", "10.1.2.3": "wide", "10.200.0.1": "wide",
                   "11.0.0.1": "unknown", "999.1.1.1": "unknown", "x": "unknown", None: "unknown"}


def test_readers(spark):
    lines = spark.createDataFrame([("1 1:0.5 3:2.0",), ("0 2:1.0 ",), ("",)], "value STRING")
    dense = [r["features"] for r in readers.labeled_dense_from_lines(lines).collect()]
    assert dense == [[0.5, 2.0], [1.0]]
    sparse = [(r["label"], r["size"], r["indices"], r["values"])
              for r in readers.libsvm_from_lines(lines).collect()]
    assert sparse == [(1.0, 3, [0, 2], [0.5, 2.0]), (0.0, 3, [1], [1.0])]
    inst_lines = spark.createDataFrame(
        [("2024-01-02 u1 pkg  1.0 store",), ("2024-01-02 u2 ",), ("bad u3 x",)], "value STRING")
    got = [tuple(map(str, r)) for r in readers.installs_from_lines(inst_lines).collect()]
    assert got == [("2024-01-02", "u1", "pkg")]
    vlines = spark.createDataFrame([("1,ann,Ann",), ("4,di,",), ("5",), ("x,y",)], "value STRING")
    got = [(r["id"], r["attrs"]) for r in readers.vertices_from_lines(vlines).collect()]
    assert got == [(1, ["ann", "Ann"]), (4, ["di"]), (5, [])]
    elines = spark.createDataFrame([("# edges",), ("",), ("1\t2",), (" 3 4",), ("1\t2",)], "value STRING")
    got = [(r["src"], r["dst"]) for r in readers.edge_list_from_lines(elines).collect()]
    assert got == [(1, 2), (3, 4), (1, 2)]


def test_labels(spark):
    df = spark.createDataFrame([(v,) for v in [0.49, 0.5, 0.51, 1.0, 1.01, float("nan"), None]],
                               "score DOUBLE")
    got = [(r[0], r[1]) for r in df.select(binary_label(F.col("score")),
                                           three_class_label(F.col("score"))).collect()]
    assert got == [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (1.0, 2.0), (0.0, 2.0),
                   (None, None)]


def test_scaling_and_scoring(spark):
    df = spark.createDataFrame([(1.0, 0.0, [1.0]), (2.0, 0.5, [2.0]), (3.0, 1.0, [3.0])],
                               "x DOUBLE, label DOUBLE, v ARRAY<DOUBLE>")
    z = [r["zx"] for r in fe.standardize(df, ["x"]).orderBy("x").collect()]
    assert z == [-1.0, 0.0, 1.0]
    a = [round(r["prediction"], 6) for r in fe.logistic_score(df, ["x"], [0.0, 1.0]).orderBy("x").collect()]
    b = [round(r["prediction"], 6) for r in
         fe.logistic_score_vectors(df, "v", [0.0, 1.0]).orderBy("x").collect()]
    assert a == b == [0.268941, 0.5, 0.731059]
    assert round(fe.rmse(fe.logistic_score(df, ["x"], [0.0, 1.0])), 5) == 0.21959
    const = spark.createDataFrame([(2.0,), (2.0,)], "x DOUBLE")
    assert [r["zx"] for r in fe.standardize(const, ["x"]).collect()] == [0.0, 0.0]


def test_least_squares(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x DOUBLE, label DOUBLE")
    model = mdl.fit_linear_regression(mdl.dense_vector(df.withColumn("a", F.array("x")), "a"))
    assert abs(model.coefficients[0] - 2.0) < 1e-9


def test_given_centres(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x DOUBLE, y DOUBLE")
    centres = [(0.0, 1.0), (10.0, 1.0)]
    assert [r["cluster"] for r in cl.assign_clusters(pts, centres).collect()] == [0, 0, 1, 1]
    assert cl.clustering_cost(pts, centres).first()["cost"] == 4.0
    tie = spark.createDataFrame([(5.0, 1.0)], "x DOUBLE, y DOUBLE")
    assert cl.assign_clusters(tie, centres).first()["cluster"] == 0


EDGES = [(1, 2), (2, 1), (3, 1), (4, 1), (5, 4)]
VERTICES = [(1, ["ann", "Ann"]), (2, ["bo", "Bo"]), (3, ["cy", "Cy"]), (4, ["di"]),
            (5, ["ed", "Ed"]), (6, ["flo", "Flo"])]


def test_graph(spark):
    edges = spark.createDataFrame(EDGES, "src BIGINT, dst BIGINT")
    verts = spark.createDataFrame(VERTICES, "id BIGINT, attrs ARRAY<STRING>")
    assert g.count_edges(edges, F.col("src") > F.col("dst")) == 4
    graph_v = g.property_graph_vertices(edges, verts)
    assert sorted(r["id"] for r in graph_v.collect()) == [1, 2, 3, 4, 5]
    kept, sub = g.subgraph(graph_v, edges, F.size("attrs") == 2)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 3, 5]
    assert sorted((r["src"], r["dst"]) for r in sub.collect()) == [(1, 2), (2, 1), (3, 1)]
    ranks = {r["id"]: r["rank"] for r in g.pagerank(kept, sub, tol=0.001).collect()}
    expected = {1: 1.459459, 2: 1.390541, 3: 0.15, 5: 0.15}
    for v, r in expected.items():
        assert abs(ranks[v] - r) < 0.01


def test_attach_vertex_attrs(spark):
    verts = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    table = spark.createDataFrame([(1, 0.5), (9, 2.0)], "user BIGINT, score DOUBLE")
    got = {r["id"]: r["score"] for r in g.attach_vertex_attrs(verts, table, "user", "score", F.lit(0.0)).collect()}
    assert got == {1: 0.5, 2: 0.0}


def test_cluster_centres_table(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (10.0, 0.0), (10.0, 1.0)], "x DOUBLE, y DOUBLE")
    model = mdl.fit_kmeans(mdl.dense_vector(pts.withColumn("a", F.array("x", "y")), "a"), k=2, seed=3)
    centres = sorted(tuple(r["center"]) for r in mdl.cluster_centres(spark, model).collect())
    assert centres == [(0.0, 0.5), (10.0, 0.5)]


def test_checked_broadcast_respects_the_bound(spark):
    from actlens.operators.relational import checked_broadcast
    small = spark.range(5).toDF("k")
    big = spark.range(50).toDF("k")
    left = spark.range(100).toDF("k")

    def plan(df):
        return df._jdf.queryExecution().sparkPlan().toString()

    assert "BroadcastHashJoin" in plan(left.join(checked_broadcast(small, max_rows=10), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(left.join(checked_broadcast(big, max_rows=10), "k"))
        assert "BroadcastHashJoin" in plan(left.join(checked_broadcast(big, max_rows=10, known_bound=5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
