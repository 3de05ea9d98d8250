"""The 34 typed schemas: column counts per type, names and keys."""

import pytest

from roadlake.specs import ENTITIES, table_spec

# Total columns and (int, string, float, double) counts of each typed table.
COUNTS = {
    "accident": (80, 40, 37, 3, 0), "cevent": (13, 8, 5, 0, 0), "crashrf": (5, 3, 2, 0, 0),
    "damage": (6, 4, 2, 0, 0), "distract": (6, 4, 2, 0, 0), "drimpair": (6, 4, 2, 0, 0),
    "driverrf": (6, 4, 2, 0, 0), "drugs": (17, 9, 7, 1, 0), "factor": (6, 4, 2, 0, 0),
    "maneuver": (6, 4, 2, 0, 0), "miacc": (11, 11, 0, 0, 0), "midrvacc": (11, 11, 0, 0, 0),
    "miper": (13, 13, 0, 0, 0), "motorcycle_helmet_laws": (4, 0, 4, 0, 0), "nmcrash": (7, 5, 2, 0, 0),
    "nmdistract": (7, 5, 2, 0, 0), "nmimpair": (7, 5, 2, 0, 0), "nmprior": (7, 5, 2, 0, 0),
    "parkwork": (115, 42, 73, 0, 0), "pbtype": (45, 24, 21, 0, 0), "person": (126, 62, 64, 0, 0),
    "personrf": (7, 5, 2, 0, 0), "pvehiclesf": (6, 4, 2, 0, 0), "race": (11, 7, 4, 0, 0),
    "safetyeq": (17, 10, 7, 0, 0), "vehicle": (203, 86, 117, 0, 0), "vehiclesf": (6, 4, 2, 0, 0),
    "vevent": (15, 10, 5, 0, 0), "violatn": (6, 4, 2, 0, 0), "vision": (6, 4, 2, 0, 0),
    "vpicdecode": (204, 90, 91, 0, 23), "vpictrailerdecode": (42, 19, 22, 0, 1), "vsoe": (9, 6, 3, 0, 0),
    "weather": (5, 3, 2, 0, 0),
}


def test_all_34_tables():
    assert sorted(ENTITIES) == sorted(COUNTS) and len(ENTITIES) == 34


@pytest.mark.parametrize("entity", sorted(COUNTS))
def test_column_counts(entity):
    spec = table_spec(entity)
    types = [c.dtype for c in spec.columns]
    total, i, s, f, d = COUNTS[entity]
    assert (len(types), types.count("int"), types.count("string"), types.count("float"), types.count("double")) == \
        (total, i, s, f, d)
    assert len({c.name for c in spec.columns}) == total


def test_cevent_names_and_irregular_inputs():
    spec = table_spec("cevent")
    assert spec.names == ["state", "state_name", "st_case", "event_num", "vnumber1", "aoi1", "aoi1_name", "soe",
                          "soe_name", "vnumber2", "vnumber2_name", "aoi2", "aoi2_name", "source_year"]
    assert spec.raw_of("event_num") == "EVENTNUM"
    acc = table_spec("accident")
    assert acc.raw_of("longitude") == "LONGITUD" and acc.raw_of("per_not_mvit") == "PERNOTMVIT"


def test_label_styles_and_keys():
    assert table_spec("vehicle").names[:3] == ["state", "statename", "st_case"]
    assert table_spec("distract").names == ["state", "state_name", "st_case", "veh_no", "drdistract",
                                            "drdistract_name", "source_year"]
    assert table_spec("race").required_raw == ("ST_CASE", "VEH_NO", "PER_NO")
    assert table_spec("nmcrash").match_key == ("st_case", "veh_no", "per_no", "source_year")
    assert table_spec("accident", year_scoped=False).match_key == ("st_case", "year")
    assert table_spec("motorcycle_helmet_laws").match_key == ("state",)
