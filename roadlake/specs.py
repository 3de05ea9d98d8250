"""Table specs of the 34 typed analysis tables.

A spec is data: the entity, its typed columns in order (raw source column,
target name, type), the raw columns that must be non-null and the match key
used for insert-only loads. Operators know nothing about crashes; they take a
spec.

Column notation: ``name:t`` with t one of i (int), s (string), f (float),
d (double). A trailing ``+`` adds the label column ``name_name`` read from the
raw ``NAMENAME``; a trailing ``*`` adds the label ``namename`` read from the
same raw column. Raw columns are the target names upper-cased, except the
irregular names in ``RAW_RENAMES``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Typed columns of each analysis table, in table order.
COLUMN_SPECS = {
    "accident": (
        "state:i+ st_case:i peds:i per_not_mvit:i ve_total:i ve_forms:i pvh_invl:i persons:i per_mvit:i "
        "county:i+ city:i+ month:i+ day:i+ day_week:i+ year:i hour:i+ minute:i+ tway_id:s tway_id2:s "
        "route:s* rur_urb:i+ func_sys:i+ rd_owner:i+ nhs:i+ sp_jur:i+ milept:f+ latitude:f+ longitude:f+ "
        "harm_ev:i+ man_coll:i+ reljct1:i+ reljct2:i+ typ_int:i+ rel_road:i+ wrk_zone:i+ lgt_cond:i+ "
        "weather:i+ sch_bus:i+ rail:i+ not_hour:i+ not_min:i+ arr_hour:i+ arr_min:i+ hosp_hr:i+ "
        "hosp_mn:i+ fatals:i "
    ),
    "cevent": (
        "state:i+ st_case:i event_num:i vnumber1:i aoi1:i+ soe:i+ vnumber2:i+ aoi2:i+ "
    ),
    "crashrf": (
        "state:i+ st_case:i crashrf:i+ "
    ),
    "damage": (
        "state:i+ st_case:i veh_no:i damage:i+ "
    ),
    "distract": (
        "state:i+ st_case:i veh_no:i drdistract:i+ "
    ),
    "drimpair": (
        "state:i+ st_case:i veh_no:i drimpair:i+ "
    ),
    "driverrf": (
        "state:i+ st_case:i veh_no:i driverrf:i+ "
    ),
    "drugs": (
        "state:i+ st_case:i veh_no:i per_no:i drugspec:i+ drugmethod:i+ drugres:i+ drugqty:i+ "
        "drugactqty:f+ druguom:i+ "
    ),
    "factor": (
        "state:i+ st_case:i veh_no:i vehiclecc:i+ "
    ),
    "maneuver": (
        "state:i+ st_case:i veh_no:i maneuver:i+ "
    ),
    "miacc": (
        "st_case:i a1:i a2:i a3:i a4:i a5:i a6:i a7:i a8:i a9:i a10:i "
    ),
    "midrvacc": (
        "st_case:i a1:i a2:i a3:i a4:i a5:i a6:i a7:i a8:i a9:i a10:i "
    ),
    "miper": (
        "st_case:i veh_no:i per_no:i p1:i p2:i p3:i p4:i p5:i p6:i p7:i p8:i p9:i p10:i "
    ),
    "motorcycle_helmet_laws": (
        "state:s required_to_wear_helmet:s motorcycle_type_vehicles_not_covered:s footnotes:s "
    ),
    "nmcrash": (
        "state:i+ st_case:i veh_no:i per_no:i nmcc:i+ "
    ),
    "nmdistract": (
        "state:i+ st_case:i veh_no:i per_no:i nmdistract:i+ "
    ),
    "nmimpair": (
        "state:i+ st_case:i veh_no:i per_no:i nmimpair:i+ "
    ),
    "nmprior": (
        "state:i+ st_case:i veh_no:i per_no:i nmaction:i+ "
    ),
    "parkwork": (
        "state:i* st_case:i veh_no:i pve_forms:i pmonth:i* pday:i* phour:i* pminute:i* pharm_ev:i* "
        "pman_coll:i* pnumoccs:i* ptype:i* phit_run:i* preg_stat:i* powner:i* pvin:s* pmodyear:i* "
        "pvpicmake:i* pvpicmodel:i* pvpicbodyclass:i* pmake:i* pmodel:i pbodytyp:i* picfinalbody:i* "
        "pgvwr_from:i* pgvwr_to:i* ptrailer:i* ptrlr1vin:s* ptrlr2vin:s* ptrlr3vin:s* ptrlr1gvwr:i* "
        "ptrlr2gvwr:i* ptrlr3gvwr:i* pmcarr_id:s* pmcarr_i1:s* pmcarr_i2:s* pv_config:i* pcargtyp:i* "
        "phaz_inv:i* phazplac:s* phaz_id:s* phaz_cno:s* phaz_rel:s* pbus_use:i* psp_use:i* pem_use:i* "
        "punderoverride:i* pimpact1:i* pveh_sev:i* ptowed:i* pm_harm:i* pfire:i* pmak_mod:s* pvin_1:s "
        "pvin_2:s pvin_3:s pvin_4:s pvin_5:s pvin_6:s pvin_7:s pvin_8:s pvin_9:s pvin_10:s pvin_11:s "
        "pvin_12:s pdeaths:i "
    ),
    "pbtype": (
        "state:i+ st_case:i veh_no:i per_no:i pbage:i+ pbsex:i+ pbptype:i+ pbcwalk:i+ pbswalk:i+ "
        "pbszone:i+ pedctype:i+ bikectype:i+ pedloc:i+ bikeloc:i+ pedpos:i+ bikepos:i+ peddir:i+ "
        "bikedir:i+ motdir:i+ motman:i+ pedleg:i+ pedsnr:i+ pedcgp:i+ bikecgp:i+ "
    ),
    "person": (
        "state:i+ st_case:i veh_no:i per_no:i ve_forms:i county:i month:i+ day:i+ hour:i+ minute:i+ "
        "harm_ev:i+ man_coll:i+ sch_bus:i+ rur_urb:i+ func_sys:i+ mod_year:i+ vpicmake:i+ vpicmodel:i+ "
        "vpicbodyclass:i+ make:i+ body_typ:i+ icfinalbody:i+ gvwr_from:i+ gvwr_to:i+ tow_veh:i+ "
        "spec_use:i+ emer_use:i+ rollover:i+ impact1:i+ fire_exp:i+ mak_mod:s+ age:i+ sex:i+ per_typ:i+ "
        "inj_sev:i+ seat_pos:i+ rest_use:i+ rest_mis:i+ helm_use:i+ helm_mis:i+ air_bag:i+ ejection:i+ "
        "ej_path:i+ extricat:i+ drinking:i+ alc_status:i+ atst_typ:i+ alc_res:i+ drugs:i+ dstatus:i+ "
        "hospital:i+ doa:i+ death_mo:i+ death_da:i+ death_yr:i+ death_tm:i+ death_hr:i+ death_mn:i+ "
        "lag_hrs:i+ lag_mins:i+ str_veh:i devtype:s+ devmotor:s+ location:s+ work_inj:i+ hispanic:i+ "
    ),
    "personrf": (
        "state:i+ st_case:i veh_no:i per_no:i personrf:i+ "
    ),
    "pvehiclesf": (
        "state:i+ st_case:i veh_no:i pvehiclesf:i+ "
    ),
    "race": (
        "state:i+ st_case:i veh_no:i per_no:i race:i+ order:i+ multrace:i+ "
    ),
    "safetyeq": (
        "state:i+ st_case:i veh_no:i per_no:i nmhelmet:i+ nmpropad:i+ nmothpro:i+ nmrefclo:i+ nmlight:i+ "
        "nmothpre:i+ "
    ),
    "vehicle": (
        "state:i* st_case:i veh_no:i ve_forms:i month:i* day:i* hour:i* minute:i* harm_ev:i* man_coll:i* "
        "numoccs:i* unittype:i* hit_run:i* reg_stat:i* owner:i* vin:s* mod_year:i* vpicmake:i* "
        "vpicmodel:i* vpicbodyclass:i* make:i* body_typ:i* icfinalbody:i* gvwr_from:i* gvwr_to:i* "
        "tow_veh:i* trlr1vin:s* trlr2vin:s* trlr3vin:s* trlr1gvwr:i* trlr2gvwr:i* trlr3gvwr:i* j_knife:i* "
        "mcarr_id:s* mcarr_i1:s* mcarr_i2:s* v_config:i* cargo_bt:i* haz_inv:i* haz_plac:i* haz_id:s* "
        "haz_cno:s* haz_rel:i* bus_use:i* spec_use:i* emer_use:i* trav_sp:i* underoverride:i* rollover:i* "
        "rolinloc:i* impact1:i* deformed:i* towed:i* m_harm:i* fire_exp:i* mak_mod:s* vin_1:s vin_2:s "
        "vin_3:s vin_4:s vin_5:s vin_6:s vin_7:s vin_8:s vin_9:s vin_10:s vin_11:s vin_12:s dr_drink:i* "
        "dr_pres:i* l_state:i* dr_zip:s* l_type:i* l_status:i* cdl_stat:i* l_endors:i* l_compl:i* "
        "l_restri:i* dr_hgt:i* dr_wgt:i* prev_acc:i* prev_sus1:i* prev_sus2:i* prev_sus3:i* prev_dwi:i* "
        "prev_spd:i* prev_oth:i* first_mo:i* first_yr:i* last_mo:i* last_yr:i* speedrel:i* vtrafway:i* "
        "vnum_lan:i* vspd_lim:i* valign:i* vprofile:i* vpavetyp:i* vsurcond:i* vtrafcon:i* vtcont_f:i* "
        "p_crash1:i* p_crash2:i* p_crash3:i* pcrash4:i* pcrash5:i* acc_type:i* acc_config:i* model:s "
        "deaths:i "
    ),
    "vehiclesf": (
        "state:i+ st_case:i veh_no:i vehiclesf:i+ "
    ),
    "vevent": (
        "state:i+ st_case:i eventnum:i veh_no:i veventnum:i vnumber1:i aoi1:i+ soe:i+ vnumber2:i+ aoi2:i+ "
    ),
    "violatn": (
        "state:i+ st_case:i veh_no:i violation:i+ "
    ),
    "vision": (
        "state:i+ st_case:i veh_no:i vision:i+ "
    ),
    "vpicdecode": (
        "state:i* st_case:i veh_no:i vehicledescriptor:s vindecodedon:s vindecodeerror:i vehicletypeid:i "
        "vehicletype:s manufacturerfullnameid:i manufacturerfullname:s makeid:i make:s modelid:i model:s "
        "modelyear:i series:s trim:s series2:s trim2:s plantcountryid:i plantcountry:s plantstate:s "
        "plantcity:s plantcompanyname:s destinationmarketid:i destinationmarket:s baseprice:d "
        "nonlanduseid:i nonlanduse:s note:s bodyclassid:i bodyclass:s doorscount:i windows:i "
        "wheelbasetypeid:i wheelbasetype:s trackwidthin:d grossvehicleweightratingfromid:i "
        "grossvehicleweightratingfrom:s grossvehicleweightratingtoid:i grossvehicleweightratingto:s "
        "grosscombweightratingfromid:i grosscombweightratingfrom:s grosscombweightratingtoid:i "
        "grosscombweightratingto:s curbweightlb:d wheelbasein_from:d wheelbasein_to:d wheelscount:i "
        "wheelsizefrontin:d wheelsizerearin:d truckbodycabtypeid:i truckbodycabtype:s truckbedtypeid:i "
        "truckbedtype:s truckbedlengthin:d bustypeid:i bustype:s busfloorconfigurationtypeid:i "
        "busfloorconfigurationtype:s buslengthft:d otherbusinfo:s custommotorcycletypeid:i "
        "custommotorcycletype:s motorcyclesuspensiontypeid:i motorcyclesuspensiontype:s "
        "motorcyclechassistypeid:i motorcyclechassistype:s othermotorcycleinfo:s steeringlocationid:i "
        "steeringlocation:s entertainmentsystemid:i entertainmentsystem:s seatscount:i seatrowscount:i "
        "transmissionspeeds:i transmissionstyleid:i transmissionstyle:s drivetypeid:i drivetype:s "
        "axlescount:i axleconfigurationid:i axleconfiguration:s brakesystemtypeid:i brakesystemtype:s "
        "brakesystemdesc:s evdriveunitid:i evdriveunit:s batterykwh_from:d batterykwh_to:d "
        "batteryv_from:d batteryv_to:d batterya_from:d batterya_to:d batterypackspervehicle:i "
        "batterymodulesperpack:i batterycellspermodule:i batterytypeid:i batterytype:s otherbatteryinfo:s "
        "chargerlevelid:i chargerlevel:s chargerpowerkw:d enginemanufacturer:s enginemodel:s "
        "engineconfigurationid:i engineconfiguration:s enginepowerkw:d enginestrokecycles:i "
        "enginecylinderscount:i enginebrakehp_from:d enginebrakehp_to:d enginecoolingtypeid:i "
        "enginecoolingtype:s displacementci:d displacementcc:d displacementl:d fueltypeprimaryid:i "
        "fueltypeprimary:s fueltypesecondaryid:i fueltypesecondary:s fueldeliveryinjectiontypeid:i "
        "fueldeliveryinjectiontype:s enginevalvetraindesignid:i enginevalvetraindesign:s "
        "engineelectrificationlevelid:i engineelectrificationlevel:s engineturboid:i engineturbo:s "
        "topspeedmph:d otherengineinfo:s seatbelttypeid:i seatbelttype:s pretensionerid:i pretensioner:s "
        "airbaglocfrontid:i airbaglocfront:s airbaglockneeid:i airbaglocknee:s airbaglocsideid:i "
        "airbaglocside:s airbagloccurtainid:i airbagloccurtain:s airbaglocseatcushionid:i "
        "airbaglocseatcushion:s otherrestraintsysteminfo:s forwardcollisionwarningid:i "
        "forwardcollisionwarning:s dynamicbrakesupportid:i dynamicbrakesupport:s crashimminentbrakingid:i "
        "crashimminentbraking:s pedestrianautoemergencybrakingid:i pedestrianautoemergencybraking:s "
        "blindspotwarningid:i blindspotwarning:s blindspotinterventionid:i blindspotintervention:s "
        "lanedeparturewarningid:i lanedeparturewarning:s lanekeepingassistanceid:i "
        "lanekeepingassistance:s lanecenteringassistanceid:i lanecenteringassistance:s backupcameraid:i "
        "backupcamera:s rearcrosstrafficalertid:i rearcrosstrafficalert:s "
        "rearautomaticemergencybrakingid:i rearautomaticemergencybraking:s parkassistid:i parkassist:s "
        "daytimerunninglightid:i daytimerunninglight:s headlamplightsourceid:i headlamplightsource:s "
        "semiautoheadlampbeamswitchingid:i semiautoheadlampbeamswitching:s adaptivedrivingbeamid:i "
        "adaptivedrivingbeam:s adaptivecruisecontrolid:i adaptivecruisecontrol:s antilockbrakesystemid:i "
        "antilockbrakesystem:s electronicstabilitycontrolid:i electronicstabilitycontrol:s tpmsid:i "
        "tpms:s automaticcrashnotificationid:i automaticcrashnotification:s eventdatarecorderid:i "
        "eventdatarecorder:s tractioncontrolid:i tractioncontrol:s autopedestrianalertingsoundid:i "
        "autopedestrianalertingsound:s keylessignitionid:i keylessignition:s saeautomationlevel_from:i "
        "saeautomationlevel_to:i autoreversesystemid:i autoreversesystem:s activesafetysysnote:s "
    ),
    "vpictrailerdecode": (
        "state:i+ st_case:i veh_no:i trailer_no:i vehicledescriptor:s vindecodedon:s vindecodeerror:i "
        "vehicletypeid:i vehicletype:s manufacturerfullnameid:i manufacturerfullname:s makeid:i make:s "
        "modelid:i model:s modelyear:i series:s trim:s plantcountryid:i plantcountry:s plantstate:s "
        "plantcity:s plantcompanyname:s nonlanduseid:i nonlanduse:s note:s bodyclassid:i bodyclass:s "
        "grossvehicleweightratingfromid:i grossvehicleweightratingfrom:s grossvehicleweightratingtoid:i "
        "grossvehicleweightratingto:s trailerbodytypeid:i trailerbodytype:s trailertypeconnectionid:i "
        "trailertypeconnection:s trailerlengthft:d othertrailerinfo:s axlescount:i axleconfigurationid:i "
        "axleconfiguration:s "
    ),
    "vsoe": (
        "state:i+ st_case:i veh_no:i veventnum:i soe:i+ aoi:i+ "
    ),
    "weather": (
        "state:i+ st_case:i weather:i+ "
    ),
}

# Target columns whose raw column is not the upper-cased target name.
RAW_RENAMES = {
    "accident": {
        "per_not_mvit": "PERNOTMVIT",
        "per_mvit": "PERMVIT",
        "longitude": "LONGITUD",
        "longitude_name": "LONGITUDNAME",
    },
    "cevent": {"event_num": "EVENTNUM"},
}

# Match keys of the insert-only loads. Every key column must be non-null in
# the raw row, except those listed in OPTIONAL_KEYS.
MATCH_KEYS = {
    "accident": ("st_case", "year"),
    "cevent": ("st_case", "event_num"),
    "crashrf": ("st_case", "crashrf"),
    "damage": ("st_case", "veh_no"),
    "distract": ("st_case", "veh_no"),
    "drimpair": ("st_case", "veh_no"),
    "driverrf": ("st_case", "veh_no"),
    "drugs": ("st_case", "veh_no", "per_no"),
    "factor": ("st_case", "veh_no"),
    "maneuver": ("st_case", "veh_no"),
    "miacc": ("st_case",),
    "midrvacc": ("st_case",),
    "miper": ("st_case", "veh_no", "per_no"),
    "motorcycle_helmet_laws": ("state",),
    "nmcrash": ("st_case", "veh_no", "per_no"),
    "nmdistract": ("st_case", "veh_no", "per_no"),
    "nmimpair": ("st_case", "veh_no", "per_no"),
    "nmprior": ("st_case", "veh_no", "per_no"),
    "parkwork": ("st_case", "veh_no"),
    "pbtype": ("st_case", "veh_no", "per_no"),
    "person": ("st_case", "veh_no", "per_no"),
    "personrf": ("st_case", "veh_no", "per_no"),
    "pvehiclesf": ("st_case", "veh_no"),
    "race": ("st_case", "veh_no", "per_no", "race"),
    "safetyeq": ("st_case", "veh_no", "per_no"),
    "vehicle": ("st_case", "veh_no"),
    "vehiclesf": ("st_case", "veh_no"),
    "vevent": ("st_case", "veh_no", "eventnum"),
    "violatn": ("st_case", "veh_no"),
    "vision": ("st_case", "veh_no"),
    "vpicdecode": ("st_case", "veh_no"),
    "vpictrailerdecode": ("st_case", "veh_no", "trailer_no"),
    "vsoe": ("st_case", "veh_no", "veventnum"),
    "weather": ("st_case",),
}

# Key columns that may be NULL in the raw row.
OPTIONAL_KEYS = {
    "crashrf": ("crashrf",),
    "nmcrash": ("veh_no",),
    "nmdistract": ("veh_no",),
    "nmimpair": ("veh_no",),
    "nmprior": ("veh_no",),
    "race": ("race",),
}

# Tables that are not tied to a crash year (the law table).
UNSCOPED = ("motorcycle_helmet_laws",)

_TYPES = {"i": "int", "s": "string", "f": "float", "d": "double"}


@dataclass(frozen=True)
class Column:
    raw: str
    name: str
    dtype: str


@dataclass(frozen=True)
class TableSpec:
    entity: str
    columns: tuple[Column, ...]
    keys: tuple[str, ...]
    required_raw: tuple[str, ...]
    year_scoped: bool = True
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def table(self) -> str:
        return f"analysis_{self.entity}"

    @property
    def names(self) -> list[str]:
        cols = [c.name for c in self.columns]
        return cols + (["source_year"] if self.year_scoped else [])

    @property
    def match_key(self) -> tuple[str, ...]:
        return self.keys + (("source_year",) if self.year_scoped else ())

    def raw_of(self, name: str) -> str:
        for c in self.columns:
            if c.name == name:
                return c.raw
        raise KeyError(name)

    def ddl(self) -> str:
        parts = [f"`{c.name}` {c.dtype}" for c in self.columns]
        if self.year_scoped:
            parts.append("`source_year` int")
        return ", ".join(parts)


def parse_columns(entity: str, text: str) -> tuple[Column, ...]:
    renames = RAW_RENAMES.get(entity, {})
    out: list[Column] = []
    for tok in text.split():
        label = tok[-1] if tok[-1] in "+*" else ""
        name, t = tok.rstrip("+*").split(":")
        raw = renames.get(name, name.upper())
        out.append(Column(raw, name, _TYPES[t]))
        if label:
            lname = f"{name}_name" if label == "+" else f"{name}name"
            out.append(Column(renames.get(lname, raw + "NAME"), lname, "string"))
    return tuple(out)


def table_spec(entity: str, year_scoped: bool | None = None) -> TableSpec:
    """The spec of one analysis table; ``year_scoped`` adds ``source_year`` to columns and key."""
    scoped = entity not in UNSCOPED if year_scoped is None else year_scoped
    columns = parse_columns(entity, COLUMN_SPECS[entity])
    keys = MATCH_KEYS[entity]
    optional = OPTIONAL_KEYS.get(entity, ())
    by_name = {c.name: c.raw for c in columns}
    required = tuple(by_name[k] for k in keys if k not in optional)
    return TableSpec(entity, columns, keys, required, scoped)


ENTITIES = tuple(COLUMN_SPECS)
CRASH_ENTITIES = tuple(e for e in ENTITIES if e not in UNSCOPED)
