"""Jobs of the display-listing category: the cleaning run and its operator-level views.

Every job takes a SparkSession and the folder holding the tables
(``listing_feed``, ``display_rules``, ``display_fields`` and, for some jobs,
``stored_displays`` and ``value_reviews``) and returns a DataFrame. The rule
catalogue is validated and compiled once per job; the feed is read with its
declared schema and cleaned in one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.operators import catalog as C
from recordsmith.operators import normalize as N
from recordsmith.operators import parse as P
from recordsmith.operators import route as RT
from recordsmith.operators import validate as V
from recordsmith.plans.pipeline import PipelineSpec, finish, plan_barrier, run_pipeline
from recordsmith.sources import tables as S

FEED_KEEP = ("msg_id", "ingest_ts")
KEY_SPECS = ("ScreenSize", "Resolution", "ResponseTime", "RefreshRate")


def display_spec(spark: SparkSession, tables_dir: str) -> PipelineSpec:
    """The display category: its rule pack from the catalogue tables and default hooks."""
    session.prepare(spark)
    pack = C.load_rule_pack(S.read_display_rules(spark, tables_dir), S.read_display_fields(spark, tables_dir))
    return PipelineSpec(pack)


def cleaned_feed(spark: SparkSession, tables_dir: str, keep=FEED_KEEP, fields=None) -> tuple[DataFrame, PipelineSpec]:
    """The cleaning result with working columns (of ``fields``, if given), and the spec that produced it."""
    spec = display_spec(spark, tables_dir)
    return run_pipeline(S.read_listing_feed(spark, tables_dir), spec, keep=keep, fields=fields), spec


def reaching_normalization(cleaned: DataFrame) -> DataFrame:
    """Rows whose record exists: accepted, or rejected only for too few key specs."""
    return cleaned.filter(F.col("reason").isNull() | (F.col("reason") == RT.TOO_FEW_SPECS))


# --- the cleaning run -------------------------------------------------------

def clean_listings_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every raw listing in one pass and route each message with a reason."""
    cleaned, spec = cleaned_feed(spark, tables_dir)
    return finish(cleaned, spec)


# Reference SQL (DuckDB): the feed exactly as stored.
READ_LISTING_FEED_SQL = """
SELECT msg_id, source_partition, source_offset, ingest_ts, key, value FROM listing_feed
"""


def read_listing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed exactly as stored, read with its declared schema."""
    return S.read_listing_feed(spark, tables_dir)


def parse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (message, key of its strict JSON object) with JSON type and text."""
    session.prepare(spark)
    return P.parse_records(S.read_listing_feed(spark, tables_dir))


def serialize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records back to JSON text: unresolved leaves left out, passthrough leaves explicit."""
    cleaned, spec = cleaned_feed(spark, tables_dir)
    return P.serialize_records(cleaned, spec.pack)


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each message carries every required key, and which are missing."""
    session.prepare(spark)
    pack = display_spec(spark, tables_dir).pack
    df = P.with_members(S.read_listing_feed(spark, tables_dir).select("msg_id", "value"), pack, pack.required)
    return df.select("msg_id", V.has_required(pack).alias("ok"), V.missing_required(pack).alias("missing"))


def require_k_of_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many key specs resolved for each record that reached normalization."""
    cleaned, spec = cleaned_feed(spark, tables_dir, fields=KEY_SPECS)
    n = V.key_spec_count(spec.pack)
    return (reaching_normalization(cleaned)
            .select("msg_id", n.alias("n_specs"), (n >= spec.pack.min_key_specs).alias("ok")))


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one route per message: accepted or rejected."""
    cleaned, _ = cleaned_feed(spark, tables_dir, fields=())
    return RT.route_records(cleaned)


def quarantine_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that would break a stage, kept as rejected rows with reason and payload."""
    cleaned, _ = cleaned_feed(spark, tables_dir, fields=())
    return RT.quarantine_errors(cleaned)


def union_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early and late rejects in one output, duplicates kept."""
    cleaned, _ = cleaned_feed(spark, tables_dir, fields=())
    return RT.union_rejects(cleaned)


def derive_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For messages passing pre-validation: the MD5 key of the URL, value unchanged."""
    session.prepare(spark)
    pack = display_spec(spark, tables_dir).pack
    df = P.with_members(S.read_listing_feed(spark, tables_dir).select("msg_id", "value"), pack, pack.required)
    keyed = df.select("msg_id", RT.url_key(pack.cols.raw("URL")).alias("key"), "value", V.has_required(pack).alias("_ok"))
    return plan_barrier(keyed).filter("_ok").drop("_ok")


# --- expansion and normalization views ---------------------------------------

def _expanded_pieces(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    cleaned, spec = cleaned_feed(spark, tables_dir, fields=(source,))
    pack = spec.pack
    targets = N.expansion_targets(pack, source)
    comp = pack.by_name[source]
    reached = reaching_normalization(cleaned).filter(pack.cols.type(source) == "string")
    parts = N.R.pieces(pack.cols.raw(source), comp.split)
    entries = [F.struct(F.lit(t).alias("field"),
                        N.R.last_matching_piece(F.col("_pieces"), pack.expand_patterns(t, source)).alias("value"))
               for t in targets]
    return (reached.select("msg_id", parts.alias("_pieces"))
            .select("msg_id", F.inline(F.array(*entries)))
            .filter(F.col("value").isNotNull()))


def expand_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Ergonomics line each adjustment field received, per message."""
    return _expanded_pieces(spark, tables_dir, "Ergonomics")


def expand_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Connectors piece each port field received, per message."""
    return _expanded_pieces(spark, tables_dir, "Connectors")


def _field_view(spark: SparkSession, tables_dir: str, names=None, **kinds) -> tuple[DataFrame, PipelineSpec]:
    cleaned, spec = cleaned_feed(spark, tables_dir, fields=names)
    pack = spec.pack
    chosen = [n for n in pack.rule_fields if names is None or n in names]
    return N.field_values_long(reaching_normalization(cleaned), pack, chosen, ["msg_id"], **kinds), spec


def _rule_view(spark: SparkSession, tables_dir: str, kind: str, **columns) -> DataFrame:
    """Field texts with the outcome of one kind of rule; only fields that have such rules are computed."""
    spec = display_spec(spark, tables_dir)
    names = [n for n in spec.pack.rule_fields if n in getattr(spec.pack, kind)]
    cleaned = run_pipeline(S.read_listing_feed(spark, tables_dir), spec, keep=("msg_id",), fields=names)
    return N.field_values_long(reaching_normalization(cleaned), spec.pack, names, ["msg_id"], with_resolved=False, **columns)


def extract_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-match extraction of each field text that has extract rules."""
    return _rule_view(spark, tables_dir, "extract", with_extract=True)


def canonicalize_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest canonical label found in each field text that has label rules."""
    return _rule_view(spark, tables_dir, "labels", with_label=True)


def resolve_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final value of each rule field text: extraction, else label, else nothing."""
    view, _ = _field_view(spark, tables_dir)
    return view


def normalize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat column per output field for every record that reached normalization."""
    cleaned, spec = cleaned_feed(spark, tables_dir)
    cols = spec.pack.cols
    return reaching_normalization(cleaned).select(
        "msg_id", *[cols.norm(f.name).alias(f.name) for f in spec.pack.output_fields])


def passthrough_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passthrough fields exactly as written."""
    cleaned, spec = cleaned_feed(spark, tables_dir)
    cols = spec.pack.cols
    return reaching_normalization(cleaned).select("msg_id", *[cols.norm(n).alias(n) for n in spec.pack.passthrough])


def nest_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested record JSON of every record that reached normalization."""
    cleaned, spec = cleaned_feed(spark, tables_dir)
    return (reaching_normalization(cleaned)
            .select("msg_id", P.record_json(F.col("_rec"), spec.pack).alias("record")))


def check_rule_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: whether the pattern compiles, its group count and its first problem."""
    return C.check_rule_catalog(S.read_display_rules(spark, tables_dir), S.read_display_fields(spark, tables_dir))


def _single_field(names: tuple[str, ...]):
    def view(spark: SparkSession, tables_dir: str) -> DataFrame:
        df, _ = _field_view(spark, tables_dir, names=names)
        if len(names) == 1:
            return df.select("msg_id", "raw", F.col("resolved").alias("value"))
        return df.select("msg_id", "field", "raw", F.col("resolved").alias("value"))
    return view


def normalize_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand text resolved to canonical brand labels."""
    return _single_field(("Brand",))(spark, tables_dir)


def normalize_screen_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagonal screen size in inches extracted from free text."""
    return _single_field(("ScreenSize",))(spark, tables_dir)


def normalize_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution text mapped to a canonical WIDTHxHEIGHT label."""
    return _single_field(("Resolution",))(spark, tables_dir)


def normalize_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response time in milliseconds extracted from free text."""
    return _single_field(("ResponseTime",))(spark, tables_dir)


def normalize_refresh_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh rate in hertz, the last rate of a range."""
    return _single_field(("RefreshRate",))(spark, tables_dir)


def normalize_panel_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel technology mapped to a canonical label."""
    return _single_field(("PanelType",))(spark, tables_dir)


def normalize_adaptive_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adaptive sync text mapped to a canonical technology label."""
    return _single_field(("AdaptiveSync",))(spark, tables_dir)


def normalize_port_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VGA, DVI, HDMI and DisplayPort resolved to a count or a yes/no flag."""
    return _single_field(("VGA", "DVI", "HDMI", "DisplayPort"))(spark, tables_dir)


def normalize_vesa_mount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VesaMount resolved to the two hole distances or a yes/no flag."""
    return _single_field(("VesaMount",))(spark, tables_dir)


def normalize_aspect_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aspect ratio as written, not reduced."""
    return _single_field(("AspectRatio",))(spark, tables_dir)


def normalize_unit_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixel pitch, pixel density, brightness and display area in their wanted units."""
    return _single_field(("PixelPitch", "PixelDensity", "Brightness", "DisplayArea"))(spark, tables_dir)


def normalize_adjustment_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand adjustment fields resolved to 'true' or 'false'."""
    return _single_field(("RemovableStand", "PivotAdjustment", "SwivelAdjustment", "TiltAdjustment"))(spark, tables_dir)


def normalize_height_curvature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Height adjustment and curvature resolved to a measure, else a flag."""
    return _single_field(("HeightAdjustment", "Curvature"))(spark, tables_dir)


def normalize_angles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swivel and tilt angles in degrees, signs dropped."""
    return _single_field(("LeftSwivel", "RightSwivel", "ForwardTilt", "BackwardTilt"))(spark, tables_dir)
