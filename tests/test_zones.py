"""The zone file: reading by header, bronze typing, staging upsert and conflicts."""

import datetime as dt

from farebox.sources.zones import bronze_zones, read_zone_csv, staged_zones, zone_conflicts, zone_rejects

AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_zone_file_read_and_cleaned(spark, tmp_path):
    # Made-up zone file content for the test, with a padded id, a repeat, a blank and a bad id.
    path = tmp_path / "zones.csv"
    path.write_text(
        "LocationID,Borough,Zone,service_zone\n"
        "1,East,Alpha,core\n"
        " 12 ,West,,outer\n"
        "007,North,Gamma,core\n"
        "1,East,Alpha Two,core\n"
        "x1,South,Delta,core\n"
    )
    lines = read_zone_csv(spark, str(path))
    assert [r.line_number for r in lines.orderBy("line_number").collect()] == [2, 3, 4, 5, 6]

    bronze = {(r.location_id, r.zone) for r in bronze_zones(lines, AS_OF).collect()}
    assert bronze == {(1, "Alpha"), (12, None), (7, "Gamma"), (1, "Alpha Two"), (None, "Delta")}

    staged = {r.location_id: (r.borough, r.zone) for r in staged_zones(lines).collect()}
    assert staged == {1: ("East", "Alpha Two"), 12: ("West", "Unknown"), 7: ("North", "Gamma")}
    assert [r.location_id for r in zone_rejects(lines).collect()] == ["x1"]

    conflicts = [(r.location_id, r.records, r.versions, r.winning_line) for r in zone_conflicts(lines).collect()]
    assert conflicts == [(1, 2, 2, 5)]
