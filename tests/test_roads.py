"""Road filter, export and graph rules on a hand-made map."""


from sirenflow.plans import roads
from sirenflow.sources.schemas import TABLE_SCHEMAS


def _map(spark):
    nodes = spark.createDataFrame([(i, 1, 40.0 + i * 0.001, -74.0, []) for i in range(1, 8)],
                                  TABLE_SCHEMAS["osm_nodes"])
    t = lambda **kv: [{"k": k, "v": v} for k, v in kv.items()]
    ways = spark.createDataFrame([
        (10, 1, [1, 2, 3], t(highway="primary_link", name="Main")),
        (11, 1, [3, 4], t(highway="footway")),
        (12, 1, [4, 5], t(highway="service")),
        (13, 1, [5, 6], []),
        (14, 1, [3, 99], t(highway="residential")),          # node 99 is missing
        (15, 1, [5, 6, 7, 5], t(highway="residential", name="", oneway="yes")),  # closed way
        (16, 1, [2, 6], t(highway="tertiary", oneway="-1", maxspeed="25 mph")),
        (17, 1, [1, 7], t(Highway="primary")),                # capitalised key is not the tag
    ], TABLE_SCHEMAS["osm_ways"])
    rels = spark.createDataFrame([
        (1, [{"type": "way", "ref": 10, "role": "from"}, {"type": "node", "ref": 2, "role": "via"},
             {"type": "way", "ref": 16, "role": "to"}], t(type="restriction", restriction="no_left_turn")),
        (2, [], t(type="restriction:hgv")),
        (3, [], t(type="Restriction")),
    ], TABLE_SCHEMAS["osm_relations"])
    return nodes, ways, rels


def test_filter_and_export(spark):
    nodes, ways, rels = _map(spark)
    kept = sorted(r["id"] for r in roads.drivable(ways).collect())
    assert kept == [10, 14, 15, 16]
    assert [r["id"] for r in roads.restriction_relations(rels).collect()] == [1]
    feats = {r["way_id"]: r for r in roads.features(roads.drivable(ways), nodes).collect()}
    assert set(feats) == {10, 15, 16}                       # a way with a missing node yields no feature
    assert feats[15]["geometry"]["coordinates"][0] == feats[15]["geometry"]["coordinates"][-1]
    assert feats[10]["properties"]["highway"] == "primary_link"
    assert feats[10]["properties"]["oneway"] == "no"
    assert feats[16]["properties"]["name"] == "Unknown Road"
    assert feats[15]["properties"]["name"] == ""
    assert feats[10]["properties"]["@id"] == "way/10"
