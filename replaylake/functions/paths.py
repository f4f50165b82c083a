"""SQL expressions for parsing and building file paths and URLs.

Paths have the form ``/ROOT/DS/...``, where ``DS`` is the date of the run that landed the file. An
archive is at ``/landing/DS/NAME.rar`` and its recordings are at ``/landing/DS/NAME/FILE.dem``.
"""

from replaylake.functions.sql import literal

LANDING_ROOT = "/landing"
ARCHIVE_SUFFIX = ".rar"
RECORDING_SUFFIX = ".dem"

# URL template for a site's match index, and the team rank cutoff the site filters it by.
INDEX_PATH = "/stats/matches?startDate=%1$s&endDate=%1$s&rankingFilter=Top%2$d"
TOP_RANK = 50

_ORIGIN = literal(r"(?s)\A.*?://[^/?#]*")


def date_segment(path: str = "file_path") -> str:
    """Extract the ``DS`` segment of a path as a string."""
    return f"substring_index(substring_index({path}, '/', 3), '/', -1)"


def path_date(path: str = "file_path") -> str:
    """Extract the ``DS`` segment of a path as a date."""
    return f"CAST({date_segment(path)} AS DATE)"


def is_odd_day(ds: str) -> str:
    """Check whether a date segment falls on an odd day of the month."""
    return f"right({ds}, 1) IN ('1', '3', '5', '7', '9')"


def last_segment(path: str = "file_path") -> str:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return f"substring_index({path}, '/', -1)"


def last_folder(path: str = "file_path") -> str:
    """Return the name of a file's parent directory. For a recording, this is the match id."""
    return f"substring_index(substring_index({path}, '/', -2), '/', 1)"


def parent_folder(path: str = "file_path") -> str:
    """Return the parent directory path, without a trailing slash."""
    return f"left({path}, length({path}) - length({last_segment(path)}) - 1)"


def is_archive(path: str = "file_path") -> str:
    """Check whether the path is an archive directly under a date's landing directory."""
    pattern = literal(rf"\A{LANDING_ROOT}/[^/]+/[^/]*\z")
    return f"(endswith({path}, '{ARCHIVE_SUFFIX}') AND {path} RLIKE {pattern})"


def is_recording(path: str = "file_path") -> str:
    """Check whether the path has the recording file extension."""
    return f"endswith({path}, '{RECORDING_SUFFIX}')"


def archive_folder(path: str = "file_path") -> str:
    """Return the directory that an archive's recordings are loaded from.

    Every occurrence of the archive suffix is removed, not just the trailing one.
    """
    return f"replace({path}, '{ARCHIVE_SUFFIX}', '')"


def download_folder(ds: str, url: str) -> str:
    """Return the landing directory for a download URL. Append the suffix for its archive path."""
    return f"concat('{LANDING_ROOT}/', CAST({ds} AS STRING), '/', {last_segment(url)})"


def index_url(site: str = "site", ds: str = "ds", top_rank: int = TOP_RANK) -> str:
    """Build the URL of a site's match index for one day."""
    path = f"format_string({literal(INDEX_PATH)}, CAST({ds} AS STRING), {top_rank})"
    return f"concat({site}, {path})"


def origin(url: str) -> str:
    """Return the scheme and host of a URL, or null if it has no scheme."""
    return f"regexp_substr({url}, {_ORIGIN})"
