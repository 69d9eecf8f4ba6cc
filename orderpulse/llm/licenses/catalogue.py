"""Known license families and their restriction scores, from 0 (unrestricted) to 1 (fully restricted)."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """Licenses that share a ``label``, matched by free-text ``phrases`` or by SPDX identifier prefixes."""

    label: str
    restriction: float
    phrases: Sequence[str] = ()
    identifiers: Sequence[str] = ()


# Normalized SPDX tag. It is followed by a colon and a license expression.
SPDX_TAG_PHRASE = "spdx license identifier"

# Field names that hold a license expression in package manifests and front matter, e.g. "license": "MIT".
FIELD_PHRASES = ("license", "licence", "license expression")

# A copyright line starts with one of these words and often ends with "all rights reserved".
COPYRIGHT_WORDS = ("copyright", "©")
RIGHTS_RESERVED_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
)

# Unrecognized identifiers and malformed expressions score high because the text needs review before reuse.
UNKNOWN_FAMILY = LicenseFamily("unknown", 0.9)

RESERVED_FAMILY = LicenseFamily(
    "reserved", 1.0, (*RIGHTS_RESERVED_PHRASES, "proprietary and confidential")
)

# Identifier prefixes of the SPDX exceptions that relax a license, and the multiplier applied to its restriction score.
LICENSE_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)
EXCEPTION_RESTRICTION_FACTOR = 0.75

# Phrases that negate the license named after them: any negation followed by any grant phrase.
_NEGATIONS = ("not", "never", "neither", "no longer")
_GRANT_PHRASES = (
    "under",
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "covered by",
)
NEGATED_GRANT_PHRASES = tuple(map(" ".join, product(_NEGATIONS, _GRANT_PHRASES)))

# Creative Commons terms beyond attribution, mapped from short code to spelled-out variants.
_CC_TERMS = {
    "nc": ("noncommercial", "non commercial"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivative works"),
    "sa": ("sharealike", "share alike"),
}


def _build_creative_commons_family(restriction: float, *terms: str) -> LicenseFamily:
    code = " ".join(["by", *terms])
    names = (
        " ".join(["creative commons attribution", *words])
        for words in product(*map(_CC_TERMS.get, terms))
    )
    label = "-".join(["cc", "by", *terms])
    return LicenseFamily(
        label,
        restriction,
        (f"cc {code}", f"creativecommons org licenses {code}", *names),
        (label,),
    )


def _build_family(
    label: str, restriction: float, names: Sequence[str], *phrases: str
) -> LicenseFamily:
    """Build a family matched by "<name> license", by ``phrases``, or by ``label`` as an identifier prefix."""
    return LicenseFamily(
        label,
        restriction,
        (*map(" ".join, product(names, ("license", "licence"))), *phrases),
        (label,),
    )


# Each phrase is a license name, the opening words of the license text, or a normalized URL.
LICENSE_FAMILIES = (
    LicenseFamily(
        "public-domain",
        0.0,
        (
            "cc0",
            "into the public domain",
            "the unlicense",
            "creativecommons org publicdomain",
        ),
        ("cc0", "unlicense", "0bsd"),
    ),
    _build_family(
        "mit",
        0.1,
        ["mit", "mit style"],
        "permission is hereby granted free of charge",
        "opensource org licenses mit",
    ),
    _build_family("isc", 0.1, ["isc"], "opensource org licenses isc"),
    _build_family(
        "bsd",
        0.1,
        ["bsd", "bsd style", "bsd 2 clause", "bsd 3 clause"],
        "redistribution and use in source and binary forms",
        "opensource org licenses bsd",
    ),
    _build_family("zlib", 0.1, ["zlib"], "opensource org licenses zlib"),
    _build_family("bsl", 0.1, ["boost software"], "boost org license"),
    _build_family("apache", 0.15, ["apache", "apache software"], "apache org licenses"),
    _build_creative_commons_family(0.2),
    _build_family("mpl", 0.4, ["mozilla public"], "mozilla org mpl"),
    _build_family("epl", 0.4, ["eclipse public"], "eclipse org legal epl"),
    _build_family(
        "lgpl",
        0.5,
        ["lesser general public", "library general public"],
        "gnu lgpl",
        "gnu org licenses lgpl",
    ),
    _build_creative_commons_family(0.5, "sa"),
    _build_family("gfdl", 0.5, ["gnu free documentation"], "gnu org licenses fdl"),
    _build_family("odbl", 0.5, ["open database"], "opendatacommons org licenses odbl"),
    _build_family(
        "gpl",
        0.6,
        ["general public"],
        "gnu gpl",
        "gplv2",
        "gplv3",
        "gnu org licenses gpl",
    ),
    _build_family("eupl", 0.6, ["european union public"]),
    _build_family(
        "agpl",
        0.7,
        ["affero general public"],
        "gnu agpl",
        "agplv3",
        "gnu org licenses agpl",
    ),
    _build_creative_commons_family(0.8, "nd"),
    _build_creative_commons_family(0.85, "nc"),
    _build_creative_commons_family(0.86, "nc", "sa"),
    _build_creative_commons_family(0.88, "nc", "nd"),
    RESERVED_FAMILY,
)


def has_identifier_prefix(identifier: str, prefix: str) -> bool:
    """Return whether the lowercased identifier equals ``prefix`` or starts with it followed by "-" or "+"."""
    return f"{identifier.lower()}-".startswith((f"{prefix}-", f"{prefix}+"))


def get_license_family(
    identifier: str, families: Sequence[LicenseFamily]
) -> LicenseFamily:
    """Return the family with the longest matching identifier prefix (case-insensitive), or ``UNKNOWN_FAMILY``."""
    matches = {
        prefix: family
        for family in families
        for prefix in family.identifiers
        if has_identifier_prefix(identifier, prefix)
    }
    return matches[max(matches, key=len)] if matches else UNKNOWN_FAMILY
