"""DuckDB equivalents of the column functions, used by ``sql`` modules to define expected results."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_CASED_CHARS = r"\p{Lu}\p{Ll}\p{Lt}"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def title(text: str) -> str:
    tokens = f"regexp_extract_all({text}, '[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+')"
    return f"array_to_string(list_transform({tokens}, lambda w: upper(w[1]) || lower(w[2:])), '')"


def capitalise(text: str) -> str:
    return f"upper(substr({text}, 1, 1)) || lower(substr({text}, 2))"


def proper_case(text: str) -> str:
    return title(strip(text))


def clean_text(text: str) -> str:
    return collapse_whitespace(proper_case(text))


def normalise_upper(text: str) -> str:
    return f"upper({strip(text)})"


def compact_degrees(name: str) -> str:
    return f"{proper_case(name)}.replace('S.T', 'ST').replace('M.T', 'MT').replace('Ph.D', 'PhD')"


def punctuate_degrees(name: str) -> str:
    return strip(
        f"{proper_case(name)}.replace('.', '. ').replace('  ', ' ').replace('St ', 'St. ')"
        ".replace('Dr ', 'Dr. ').replace('Phd', 'Ph.D').replace('Ph.D.', 'Ph.D')"
        ".replace('Mkom', 'M.Kom').replace('Skom', 'S.Kom').replace('Spt', 'S.Pt')"
    )


def normalised_status(status: str) -> str:
    return f"coalesce(nullif({collapse_whitespace(normalise_upper(status))}, ''), 'UNKNOWN')"


def in_date_range(day: str) -> str:
    return f"({day} BETWEEN DATE '1900-01-01' AND DATE '2262-04-11')"


def term_columns(day: str) -> str:
    return (
        f"year({day})::INT AS tahun, "
        f"CASE WHEN month({day}) <= 6 THEN 'Genap' ELSE 'Ganjil' END AS semester_akademik"
    )


def flag(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def sum_if(value: str, condition: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::BIGINT"


def round_two_decimals(value: str) -> str:
    return f"coalesce(round_even({value} * 100, 0) / 100, 0)::DOUBLE"
