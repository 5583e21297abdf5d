"""Build the staff dimension from advisor records and the free-text lecturer names on sections.

Names are normalised before matching, ignoring honorifics, degrees, accents, case, spaces and
punctuation. A lecturer is linked to an advisor by exact or fuzzy match, falling back to the match
of its spelling group. Unmatched lecturers become new staff records. They are also flagged as
``doubtful`` if several advisors match equally well or the name is too short to match reliably.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    expr,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_replace,
    reverse,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from starloom.functions.text import clean_text, fold_lower
from starloom.operators.joins import lookup_join
from starloom.operators.keys import assign_sequential_keys
from starloom.operators.rows import first_per_key
from starloom.operators.spelling import generate_deletion_variants
from starloom.plans.audits.identities import (
    group_lecturer_spellings,
    normalise_spelling,
)
from starloom.plans.loading import LoadReport, report_load
from starloom.schemas import ADVISORS, SECTIONS
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import scratch_scope, stage
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

DIM_STAFF = TableSpec(
    "dim_staff", staff_id="bigint", staff_name="string", dosen_wali_id="bigint"
)
LECTURER_LINKS = TableSpec(
    "bridge_lecturer_staff",
    spelling="string",
    sections="bigint",
    staff_id="bigint",
    link="string",
    namesakes="bigint",
    closest_names="bigint",
    closest_advisor_id="bigint",
)

# Honorifics and degrees that also appear without dots. Dotted forms are matched by regex.
TITLES = (
    "prof",
    "dr",
    "drs",
    "ir",
    "st",
    "mt",
    "phd",
    "skom",
    "mkom",
    "spt",
    "bsc",
    "msc",
    "mba",
)
# Normalised names that do not identify a person.
PLACEHOLDER_NAMES = ("", "timdosen")
# Below this length, a name one edit away is as likely to be a different person as a typo.
MIN_FUZZY_NAME_LENGTH = 7

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"
_LEADING_ABBREVIATIONS = r"^(?:\p{L}{2,4}\.\s*+)++(?=\p{L})"
_DOTTED_DEGREE = r"(?<=[\s,])(?!\G)(?:ph|\p{L})(?:\.\p{L}{1,4})++\b"


def normalise_name(
    spelling: Column | str, titles: Sequence[str] = TITLES, max_title_edits: int = 0
) -> Column:
    """Normalise a name for matching, reordering ``family, given`` to put the given name first.

    Removes words within ``max_title_edits`` of a title, trailing dotted degrees such as ``m.sc.``
    and leading abbreviations such as ``drg.``. Initials are preserved.
    """
    name = regexp_replace(translate(spelling, _ACCENTED, _PLAIN), r"\p{M}", "")
    name = regexp_replace(name, f"{_LEADING_ABBREVIATIONS}|{_DOTTED_DEGREE}", " ")

    def is_name_token(token: Column) -> Column:
        title_array = array(*map(lit, titles)).cast("array<string>")
        return ~exists(
            title_array, lambda title: levenshtein(token, title, max_title_edits) >= 0
        )

    def normalise_part(part: Column) -> Column:
        return array_join(F.filter(split(part, r"[^\p{L}\p{N}]+"), is_name_token), "")

    return array_join(reverse(transform(split(name, ","), normalise_part)), "")


def _resolve_advisor_identities(source: Source, titles: Sequence[str]) -> DataFrame:
    """Map each advisor record to the lowest id with the same normalised name and email."""
    records = source.read(ADVISORS).select(
        "id",
        normalise_spelling("nama"),
        coalesce(fold_lower("email"), col("id").cast("string")),
    )
    records = records.toDF("id", "spelling", "mailbox")
    records = records.withColumn("name", normalise_name("spelling", titles))
    canonical_ids = records.groupBy("name", "mailbox").agg(
        F.min("id").alias("dosen_wali_id")
    )
    return lookup_join(
        records, canonical_ids, ["name", "mailbox"], nulls_match=True
    ).drop("mailbox")


def _edit_distance() -> Column:
    """Return the edit distance from ``reading`` to ``name``; an adjacent transposition costs one.

    Assumes the two are equal after deleting the characters at ``position`` and ``name_position``.
    """
    is_anagram = sort_array(split("reading", "")) == sort_array(split("name", ""))
    is_transposition = is_anagram & (F.abs(col("position") - col("name_position")) == 1)
    return least(levenshtein("reading", "name", 2), when(is_transposition, 1))


def _find_closest_names(
    spellings: DataFrame, names: DataFrame, titles: Sequence[str]
) -> DataFrame:
    """Find the closest advisor names for each spelling using symmetric delete matching.

    Returns the minimum ``edits``, the tie count ``closest_names`` and the first tied ``name``.
    A deletion variant matches at most one name per position and letter, which bounds the number
    of candidates. A second normalisation also strips misspelled titles, and is used only if it
    gives a closer match than the first.
    """
    normalised_forms = array_distinct(
        array(*(normalise_name("spelling", titles, n) for n in (0, 1)))
    )
    probes = spellings.select(
        "spelling", posexplode(normalised_forms).alias("liberty", "reading")
    )
    index = generate_deletion_variants(names, "name", whole=True).withColumnRenamed(
        "position", "name_position"
    )
    pairs = lookup_join(
        generate_deletion_variants(probes, "reading", whole=True),
        index,
        "digest",
        "inner",
    )
    ties = pairs.groupBy("spelling", _edit_distance().alias("edits"), "liberty").agg(
        F.min("name").alias("name"), count_distinct("name").alias("closest_names")
    )
    return first_per_key(ties, ["spelling"], ["edits", "liberty"]).drop("liberty")


def link_lecturers(
    spellings: DataFrame, advisors: DataFrame, titles: Sequence[str] = TITLES
) -> DataFrame:
    """Match each grouped lecturer spelling to an advisor, if any, and record the match type.

    Ties between ``namesakes`` are broken by matching titles, then by lowest id. A ``doubtful``
    spelling is left unlinked, but includes its ``closest_advisor_id`` for review.
    """
    named_advisors = advisors.where(~col("name").isin(*PLACEHOLDER_NAMES))
    by_name = named_advisors.groupBy("name").agg(
        F.min("dosen_wali_id").alias("first_id"),
        count_distinct("dosen_wali_id").alias("namesakes"),
    )
    by_titles = named_advisors.groupBy("name", col("spelling").alias("proposed")).agg(
        F.min("dosen_wali_id").alias("titled_id")
    )
    is_confident = (col("closest_names") == 1) & (
        length("name") >= MIN_FUZZY_NAME_LENGTH * col("edits")
    )
    closest = _find_closest_names(spellings, by_name.select("name"), titles)
    closest = lookup_join(
        closest, by_name.select("name", expr("first_id closest_advisor_id")), "name"
    )
    direct_matches = stage(spellings.join(closest, "spelling", "left")).rows
    group_matches = first_per_key(
        direct_matches.where(is_confident), ["proposed"], ["edits", -col("sections")]
    )
    rows = lookup_join(
        direct_matches,
        group_matches.select("proposed", col("name").alias("group_name")),
        "proposed",
    )
    use_group_match = expr("name IS NULL OR closest_names = 1 AND name = group_name")
    matched_name = when(is_confident, col("name")).when(
        use_group_match, col("group_name")
    )
    rows = rows.withColumns({"is_sure": is_confident, "name": matched_name})
    rows = lookup_join(
        lookup_join(rows, by_name, "name"), by_titles, ["name", "proposed"]
    )
    rows = rows.withColumn(
        "proposed", expr("if(closest_names IS NULL, proposed, spelling)")
    )
    unmatched_name = when(col("name").isNull(), normalise_name("proposed", titles))
    match_type = (
        when(col("is_sure") & (col("edits") == 0), "same_name")
        .when(col("is_sure"), "typo")
        .when(col("name").isNotNull(), "spelling_group")
        .when(unmatched_name.isin(*PLACEHOLDER_NAMES), "placeholder")
        .when(col("closest_names").isNotNull(), "doubtful")
        .otherwise("lecturer_only")
    )
    return rows.select(
        "spelling",
        "sections",
        "proposed",
        coalesce("titled_id", "first_id").alias("dosen_wali_id"),
        unmatched_name.alias("own_name"),
        match_type.alias("link"),
        "namesakes",
        "closest_names",
        "closest_advisor_id",
    )


@scratch_scope()
def load_staff(
    source: Source, warehouse: Warehouse, titles: Sequence[str] = TITLES
) -> LoadReport:
    """Rebuild the staff dimension and the bridge table that maps lecturer spellings to it.

    ``titles`` lists the lowercase words to strip from names.
    """
    table = warehouse.table(DIM_STAFF)
    natural_key = ["own_name", "dosen_wali_id"]
    advisors = stage(_resolve_advisor_identities(source, titles)).rows
    links = stage(
        link_lecturers(
            group_lecturer_spellings(source.read(SECTIONS)), advisors, titles
        ),
        linked=count("dosen_wali_id"),
    )
    lecturers = links.rows.where("link IN ('lecturer_only', 'doubtful')")
    lecturers = lecturers.withColumn("spelling", col("proposed"))
    people = advisors.where("id = dosen_wali_id").unionByName(
        first_per_key(lecturers, ["own_name"], [-col("sections")]),
        allowMissingColumns=True,
    )
    people = people.select(*natural_key, clean_text("spelling").alias("staff_name"))
    staff = assign_sequential_keys(people, "staff_id", order_by=natural_key).rows
    warehouse.table(LECTURER_LINKS).replace(
        lookup_join(links.rows, staff, natural_key, nulls_match=True)
    )
    return report_load(
        table, spellings=links.size, **links.metrics, loaded=table.replace(staff)
    )


def lecturer_advisor_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every staff member with the lecturer spellings linked to them."""
    warehouse = create_scratch_warehouse(spark)
    load_staff(ParquetSource(spark, source_dir), warehouse)
    rows = warehouse.read(DIM_STAFF).join(
        warehouse.read(LECTURER_LINKS), "staff_id", "full"
    )
    return rows.fillna({"link": "advisor_only", "sections": 0})
