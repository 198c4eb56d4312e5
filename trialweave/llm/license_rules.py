"""Pattern rules for license detection.

Patterns match whole words in normalised text, where A to Z are lowercased and each run of ASCII
punctuation or whitespace is collapsed to one space: ``Apache-2.0`` becomes ``apache 2 0``.
"""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule, evaluated only on texts that contain one of its ``keywords`` as a word.

    A rule without a ``label`` reports no license and only suppresses overlapping matches.
    ``lead`` is a prefix pattern (words with trailing spaces) that must directly precede a match.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    lead: str = ""


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_GPL = f"general public {_LICENSE}"
_LGPL = f"(?:lesser|library) {_GPL}"
_PUBLISHED_BY_FSF = "as published by the free software foundation"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"

# An SPDX expression can combine identifiers, e.g. ``GPL-2.0-or-later WITH Classpath-exception-2.0``.
_SPDX_SUFFIX = (
    "[0-9]+|clause|only|or later|by|sa|nc|nd|with(?: [a-z]+){1,2} (?:exception|note)"
)
_SPDX_TAG_PREFIX = f"spdx license identifier (?:[0-9a-z]+(?: (?:{_SPDX_SUFFIX})){{0,8}} (?:or|and) ){{0,30}}?"

_LICENSED_UNDER_PREFIX = f"(?:{_LICENSE}d?|(?:under|terms of)(?: the)?) "

# Each entry is (label, keywords, pattern), optionally followed by a ``lead`` prefix pattern.

# False positives: phrases that mention a license that does not apply.
_NEGATIONS = [
    (None, "domain", "(?:not|no longer|never) (?:in|part of) the public domain"),
    (None, "domain", "public domain (?:names?|registry|registrar|suffix)"),
    (None, "gpl", "(?:not|no longer) (?:licensed |released )?under the (?:gnu )?gpl"),
    (None, "gpl", "gpl (?:in)?compatible"),
    (None, "proprietary", "non proprietary (?:and confidential|software)"),
    (None, "commons", "not (?:covered by|under) (?:a|the|our) creative commons"),
]

# Machine-readable SPDX tags.
_SPDX_TAGS = [
    ("mit", "spdx", "mit", _SPDX_TAG_PREFIX),
    ("mit-0", "spdx", "mit 0", _SPDX_TAG_PREFIX),
    ("apache-1.1", "spdx", "apache 1 1", _SPDX_TAG_PREFIX),
    ("apache-2.0", "spdx", "apache 2 0", _SPDX_TAG_PREFIX),
    ("apache-2.0-llvm", "spdx", "apache 2 0 with llvm exception", _SPDX_TAG_PREFIX),
    ("gpl-2.0", "spdx", "gpl 2 0(?: only)?", _SPDX_TAG_PREFIX),
    ("gpl-2.0-or-later", "spdx", "gpl 2 0 or later", _SPDX_TAG_PREFIX),
    ("gpl-3.0", "spdx", "gpl 3 0(?: only)?", _SPDX_TAG_PREFIX),
    ("gpl-3.0-or-later", "spdx", "gpl 3 0 or later", _SPDX_TAG_PREFIX),
    ("lgpl-2.1", "spdx", "lgpl 2 1", _SPDX_TAG_PREFIX),
    ("lgpl-3.0", "spdx", "lgpl 3 0", _SPDX_TAG_PREFIX),
    ("agpl-3.0", "spdx", "agpl 3 0", _SPDX_TAG_PREFIX),
    ("bsd-2-clause", "spdx", "bsd 2 clause", _SPDX_TAG_PREFIX),
    ("bsd-3-clause", "spdx", "bsd 3 clause", _SPDX_TAG_PREFIX),
    ("bsd-4-clause", "spdx", "bsd 4 clause", _SPDX_TAG_PREFIX),
    ("0bsd", "spdx", "0bsd", _SPDX_TAG_PREFIX),
    ("isc", "spdx", "isc", _SPDX_TAG_PREFIX),
    ("mpl-2.0", "spdx", "mpl 2 0", _SPDX_TAG_PREFIX),
    ("epl-1.0", "spdx", "epl 1 0", _SPDX_TAG_PREFIX),
    ("epl-2.0", "spdx", "epl 2 0", _SPDX_TAG_PREFIX),
    ("bsl-1.0", "spdx", "bsl 1 0", _SPDX_TAG_PREFIX),
    ("zlib", "spdx", "zlib", _SPDX_TAG_PREFIX),
    ("unlicense", "spdx", "unlicense", _SPDX_TAG_PREFIX),
    ("cc0", "spdx", "cc0 1 0", _SPDX_TAG_PREFIX),
    ("proprietary", "spdx", "(?:unlicensed|licenseref proprietary)", _SPDX_TAG_PREFIX),
]

# Clauses from license texts and their standard notices.
_CLAUSES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "bsl-1.0",
        "hereby",
        "is hereby granted free of charge to any person or organization",
    ),
    (
        "ofl",
        "font",
        "obtaining a copy of the font software to use study copy merge embed",
    ),
    ("ofl", "font", "permission is hereby granted(?: [a-z]+){9} of the font software"),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "gpl-2.0",
        "foundation",
        f"gnu {_GPL} (?:version 2 {_PUBLISHED_BY_FSF}|{_PUBLISHED_BY_FSF} version 2)",
    ),
    (
        "gpl-3.0",
        "foundation",
        f"gnu {_GPL} (?:version 3 {_PUBLISHED_BY_FSF}|{_PUBLISHED_BY_FSF} version 3)",
    ),
    (
        "gpl-1.0-or-later",
        "foundation",
        f"gnu {_GPL} {_PUBLISHED_BY_FSF} either version 1",
    ),
    (
        "gpl-2.0-or-later",
        "foundation",
        f"gnu {_GPL} {_PUBLISHED_BY_FSF} either version 2",
    ),
    (
        "gpl-3.0-or-later",
        "foundation",
        f"gnu {_GPL} {_PUBLISHED_BY_FSF} either version 3",
    ),
    ("lgpl-2.0", "foundation", f"{_LGPL} {_PUBLISHED_BY_FSF} (?:either )?version 2"),
    ("lgpl-2.1", "foundation", f"{_LGPL} {_PUBLISHED_BY_FSF} (?:either )?version 2 1"),
    ("lgpl-3.0", "foundation", f"{_LGPL} {_PUBLISHED_BY_FSF} (?:either )?version 3"),
    ("agpl-3.0", "affero", f"affero {_GPL} {_PUBLISHED_BY_FSF} (?:either )?version 3"),
    ("gpl-classpath", "classpath", "subject to the classpath exception"),
    ("gpl-gcc-runtime", "gcc", "gcc runtime library exception"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "accompanying",
        "this program and the accompanying materials are made available",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("eupl", "eupl", "subsequent versions of the eupl"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "public-domain",
        "disclaims",
        "the authors? disclaims copyright to this source code",
    ),
    ("public-domain", "copyright", "free of known (?:restrictions under )?copyright"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2.0",
        "hosted",
        "provide the software to third parties as a hosted or managed",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any",
    ),
    (
        "cc-by-nc",
        "permits",
        f"permits (?:unrestricted |any )?{_NC} use distribution and",
    ),
    ("proprietary", "reproduced", "no part of this (?:[a-z]+ ){1,2}may be reproduced"),
    ("proprietary", "copying", "unauthori[sz]ed copying of this file"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "proprietary",
        "is the confidential and proprietary information of",
    ),
]

# License names that specify a version or variant, and license URLs.
_VARIANTS = [
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit-0", "attribution", f"mit no attribution(?: {_LICENSE})?"),
    ("mit", "opensource", f"{_OSI_SITE} mit"),
    ("gpl-1.0", "general", f"{_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", "gnu", f"gnu {_GPL} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gnu", f"gnu {_GPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {_GPL}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {_GPL}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gplv?2|gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gplv?3|gpl {_VERSION_PREFIX}3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "gpl gplv2",
        f"(?:gplv2|gpl {_VERSION_PREFIX}2(?: 0)?) {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gplv3",
        f"(?:gplv3|gpl {_VERSION_PREFIX}3(?: 0)?) {_OR_LATER}",
    ),
    ("lgpl-2.0", "lesser library", f"{_LGPL} {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} (?:lgpl )?{_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lesser library", f"{_LGPL} (?:lgpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.0", "lgpl lgplv2", f"lgplv2|lgpl {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2", f"lgplv2 1|lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl lgplv3", f"lgplv3|lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-1.0", "affero", f"affero {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("agpl-3.0", "affero", f"affero {_GPL} (?:agpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl agplv3", f"agplv3|agpl {_VERSION_PREFIX}3(?: 0)?"),
    (
        "gfdl-1.1",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("0bsd", "0bsd bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("mpl-1.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    (
        "cddl-1.0",
        "cddl distribution",
        f"(?:and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "cddl distribution",
        f"(?:and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.1",
        "eupl european",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "eupl european",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("osl-3.0", "software", f"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) {_VERSION_PREFIX}1 3[abc]?",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LICENSE}|busl) {_VERSION_PREFIX}1 1",
    ),
    ("ogl-3.0", "government", f"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "commons", _CC),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by nc nd"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "creative commons namensnennung keine bearbeitung(?:en)?",
    ),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by-nd", "modification", f"{_CC} pas de modification"),
    ("cc-by-nc", "commerciale", f"{_CC} pas d[ ’]utilisation commerciale"),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc0",
        "cc0 commons",
        "cc0(?: 1 0)?(?: public domain dedication)?|creative commons zero",
    ),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
]

# Ambiguous abbreviations ("EPL 2-0" could be a sports score) only match next to licensing terms.
_SHORT_FORMS = [
    ("mpl-1.0", "mpl", f"mpl {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("afl-3.0", "afl", f"afl {_VERSION_PREFIX}3 0"),
    ("osl-3.0", "osl", f"osl {_VERSION_PREFIX}3 0"),
    ("ecl-2.0", "ecl", f"ecl {_VERSION_PREFIX}2 0"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION_PREFIX}1 1"),
]
_VARIANTS += [(*entry, _LICENSED_UNDER_PREFIX) for entry in _SHORT_FORMS]
_VARIANTS += [
    (label, keyword, f"{pattern} {_LICENSE}d?")
    for label, keyword, pattern in _SHORT_FORMS
]

# Unversioned names of the three most common licenses.
_COMMON_NAMES = [
    ("mit", "license", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
]

# Other unversioned license names.
_NAMES = [
    ("mit", "licence licensed", "mit (?:licence|licensed)"),
    ("mit", "lizenz", "mit lizenz", "(?:unter|gemäß|bedingungen)(?: der| einer)? "),
    ("mit", "licencia licenza licence", "(?:licencia|licenza|sous licence) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("apache", "apache", f"apache (?:licence|licensed|lizenz|software {_LICENSE})"),
    ("gpl", "licence", "general public licence|licence publique générale"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under the gpl"),
    ("lgpl", "lesser library lgpl", f"{_LGPL}|lgpl"),
    ("agpl", "affero agpl", f"affero {_GPL}|agpl"),
    ("gfdl", "gnu gfdl", f"gnu free documentation {_LICENSE}|gfdl"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"(?:perl|clarified|terms of the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("psf", "psf", f"psf {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("w3c", "w3c", f"w3c (?:software (?:notice )?(?:and )?)?(?:document )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("sspl", "server sspl", f"server side public {_LICENSE}|sspl"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("polyform", "polyform", "polyform (?:noncommercial|shield|strict|small business)"),
    ("commons-clause", "commons", "commons clause"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail rail", f"openrail|open rail (?:m )?{_LICENSE}"),
    ("odbl", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by", "commons odc", "open data commons attribution|odc by"),
    ("pddl", "dedication pddl", f"public domain dedication and {_LICENSE}|pddl"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("fal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("cc-by", "cc", "under (?:a |the )?cc by"),
    ("cc", "commons", "creative commons"),
]

# Copyright and usage statements that do not name a license.
_HINTS = [
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|domaine public|dominio público",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("proprietary", "proprietary", "proprietary (?:and confidential|software)"),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "permission",
        "without (?:the )?(?:prior|express) written permission",
    ),
    ("non-commercial", "commercial noncommercial", f"for {_NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is prohibited",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-mining",
        "mining",
        "text and data mining (?:is prohibited|rights are reserved)",
    ),
    ("no-mining", "train", "(?:may|must) not be used to train"),
]


def _build_rule_tier(
    entries: Iterable[tuple], priority: int, confidence: float
) -> tuple[LicenseRule, ...]:
    return tuple(
        LicenseRule(
            label, tuple(keywords.split()), pattern, priority, confidence, *lead
        )
        for label, keywords, pattern, *lead in entries
    )


COMMON_NAME_RULES = _build_rule_tier(_COMMON_NAMES, priority=1, confidence=0.7)

RULES = (
    *_build_rule_tier(_NEGATIONS, priority=5, confidence=0.0),
    *_build_rule_tier(_SPDX_TAGS, priority=4, confidence=0.99),
    *_build_rule_tier(_CLAUSES, priority=3, confidence=0.95),
    *_build_rule_tier(_VARIANTS, priority=2, confidence=0.9),
    *COMMON_NAME_RULES,
    *_build_rule_tier(_NAMES, priority=1, confidence=0.7),
    *_build_rule_tier(_HINTS, priority=0, confidence=0.4),
)
