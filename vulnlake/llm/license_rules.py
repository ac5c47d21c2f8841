"""License detection rules in priority order: license text, versioned names, unversioned names, then hints.

Each pattern is a regular expression over lowercase words separated by single spaces, where `~` matches any word.
Punctuation is a word separator, so "GPL-2.0" becomes "gpl 2 0". A rule's keyword must appear as a whole word in
every match of its pattern.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_PUBLIC_LICENSE = f"public {_LICENSE}"
_LATER = "(?:or (?:at your option )?(?:any )?(?:later|newer)(?: version)?)"
_FSF_CLAUSE = f"general {_PUBLIC_LICENSE} as published by the free software foundation"
_GNU_PREFIX = "(?:modify it under the terms of the )?gnu"
_CC_VERSION = "(?: [1-4] [05])?"
_CC_ATTRIBUTION = "creative commons attribution"
_NC = "(?:non commercial|noncommercial)"
_SA = "(?:share alike|sharealike)"
_CC_NO_DERIVATIVES = "(?:no |no)deriv(?:s|atives|ative works)"

# Phrases from license texts and standard license notices.
_LICENSE_TEXT_PATTERNS = [
    (
        "mit",
        "charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "and or distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    (
        "boost",
        "organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "(?:may|may not) be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "apache",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_GNU_PREFIX} affero {_FSF_CLAUSE} either version 3",
    ),
    ("agpl-3.0", "affero", f"{_GNU_PREFIX} affero {_FSF_CLAUSE} version 3"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"{_GNU_PREFIX} lesser {_FSF_CLAUSE} either version 3",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"{_GNU_PREFIX} lesser {_FSF_CLAUSE} either version 2 1",
    ),
    (
        "lgpl-2.0-or-later",
        "foundation",
        f"{_GNU_PREFIX} (?:lesser|library) {_FSF_CLAUSE} either version 2",
    ),
    ("lgpl-3.0", "lesser", f"{_GNU_PREFIX} lesser {_FSF_CLAUSE} version 3"),
    ("lgpl-2.1", "lesser", f"{_GNU_PREFIX} lesser {_FSF_CLAUSE} version 2 1"),
    ("gpl-3.0-or-later", "foundation", f"{_GNU_PREFIX} {_FSF_CLAUSE} either version 3"),
    ("gpl-2.0-or-later", "foundation", f"{_GNU_PREFIX} {_FSF_CLAUSE} either version 2"),
    ("gpl-3.0", "foundation", f"{_GNU_PREFIX} {_FSF_CLAUSE} version 3"),
    ("gpl-2.0", "foundation", f"{_GNU_PREFIX} {_FSF_CLAUSE} version 2"),
    (
        "agpl",
        "affero",
        f"modify it under the terms of the gnu affero general {_PUBLIC_LICENSE} as published",
    ),
    (
        "lgpl",
        "gnu",
        f"modify it under the terms of the gnu (?:lesser|library) general {_PUBLIC_LICENSE} as published",
    ),
    (
        "gpl",
        "gnu",
        f"modify it under the terms of the gnu general {_PUBLIC_LICENSE} as published",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0-no-copyleft",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "epl",
        "accompanying",
        "this program and the accompanying materials are made available under",
    ),
    ("cddl", "cddl", "when distributing covered code include this cddl header"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "ssleay",
        "cryptographic",
        "this product includes cryptographic software written by",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "supporting",
        "copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "fsf-all-permissive",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("perl", "perl", "under the same terms as (?:the )?perl (?:~ ){0,4}itself"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "classpath-exception",
        "link",
        "give you permission to link this library with independent modules",
    ),
    (
        "us-government-work",
        "government",
        "(?:is )?a work of the (?:united states|u s|us) (?:federal )?government",
    ),
    ("proprietary", "reproduced", "no part of this (?:~ ){1,3}may be reproduced"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) (?:~ ){0,10}prohibited",
    ),
]

# License names with a version or variant, short identifiers and URLs.
_VERSIONED_NAME_PATTERNS = [
    ("agpl-3.0-or-later", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)? {_LATER}"),
    ("lgpl-3.0-or-later", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)? {_LATER}"),
    ("lgpl-2.1-or-later", "lgpl", f"lgpl {_VERSION_PREFIX}2 1 {_LATER}"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:general {_PUBLIC_LICENSE}|gpl) {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("agpl-1.0", "agpl", f"agpl {_VERSION_PREFIX}1 0"),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser (?:general {_PUBLIC_LICENSE}|gpl) {_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser (?:general {_PUBLIC_LICENSE}|gpl) {_VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library general {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-2.0", "lgpl", f"lgpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)? {_LATER}"),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)? {_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {_LATER}"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {_LATER}"),
    (
        "gpl-3.0-or-later",
        "gnu",
        f"gnu general {_PUBLIC_LICENSE} {_VERSION_PREFIX}3(?: 0)? {_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gnu",
        f"gnu general {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)? {_LATER}",
    ),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?general {_PUBLIC_LICENSE} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?general {_PUBLIC_LICENSE} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-1.0", "gnu", f"gnu general {_PUBLIC_LICENSE} (?:version |v)1(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gfdl-1.3",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    ("gfdl-1.3", "gfdl", f"gfdl {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "gfdl", f"gfdl {_VERSION_PREFIX}1 2"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "apache",
        f"(?:identifier|under|under the|{_LICENSE}) apache 2 0|apache 2(?: 0)? {_LICENSE}d?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mit-0", "mit", "mit no attribution|identifier mit 0"),
    ("mit", "spdx", "spdx license identifier mit(?! 0)"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|(?:4 clause|four clause) bsd|original bsd {_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd 3 clause|(?:3 clause|three clause) bsd|(?:new|modified|revised) bsd {_LICENSE}",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd 2 clause|(?:2 clause|two clause) bsd|simplified bsd {_LICENSE}",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("0bsd", "0bsd", "0bsd"),
    ("mpl-2.0", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1.0", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("epl-2.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", "epl", "epl (?:2 0|v20)"),
    ("epl-1.0", "epl", "epl (?:1 0|v10)"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("afl-3.0", "afl", "afl 3 0"),
    ("osl-3.0", "osl", "osl 3 0"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("ofl-1.1", "ofl", "ofl 1 1"),
    ("lppl-1.3", "lppl", "lppl 1 3[abc]?"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2", "cecill", f"cecill {_VERSION_PREFIX}2(?: [01])?"),
    ("boost", "bsl", "bsl 1 0"),
    ("boost", "boost", "boost org license 1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("sspl", "sspl", f"sspl {_VERSION_PREFIX}1(?: 0)?"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("upl", "upl", "upl 1 0"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("pddl", "pddl", "pddl 1 0"),
    ("odc-by", "odc", "odc by(?: 1 0)?"),
    ("cdla-permissive", "cdla", "cdla permissive(?: [12] 0)?"),
    ("cdla-sharing", "cdla", "cdla sharing(?: 1 0)?"),
    (
        "ogl-uk-3.0",
        "government",
        f"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    (
        "mulan-psl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})|under (?:a |the )?cc by"),
    ("cc-by-nc-sa", "commons", f"{_CC_ATTRIBUTION} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC_ATTRIBUTION} {_NC} {_CC_NO_DERIVATIVES}"),
    ("cc-by-nc", "commons", f"{_CC_ATTRIBUTION} {_NC}"),
    ("cc-by-nd", "commons", f"{_CC_ATTRIBUTION} {_CC_NO_DERIVATIVES}"),
    ("cc-by-sa", "commons", f"{_CC_ATTRIBUTION} {_SA}"),
    ("cc-by", "commons", _CC_ATTRIBUTION),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung (?:nicht |nicht)kommerziell"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", "attribution pas (?:d |d’)utilisation commerciale"),
    ("cc-by-sa", "compartirigual", "(?:atribución|reconocimiento) compartirigual"),
    ("cc-by-nc", "nocomercial", "(?:atribución|reconocimiento) nocomercial"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cc0", "commons", "creative commons (?:zero|cc0|public domain dedication)"),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero"),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark"),
]

# The three most common license names, in their standard spelling.
COMMON_NAME_RULES = (
    LicenseRule("mit", "mit", "mit license", 0.8),
    LicenseRule("apache", "apache", "apache license", 0.8),
    LicenseRule("gpl", "general", "general public license", 0.8),
)

_UNVERSIONED_NAME_PATTERNS = [
    ("agpl", "affero", f"(?:gnu )?affero (?:general {_PUBLIC_LICENSE}|gpl)"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) general {_PUBLIC_LICENSE}"),
    ("gpl", "licence", "general public licence"),
    (
        "gpl",
        "gnu",
        f"gnu (?:gpl|{_PUBLIC_LICENSE})|licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    (
        "mit",
        "mit",
        "mit (?:licence|licensed|style licen[sc]e)|(?:licensed under|sous licence|licencia) mit",
    ),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("apache", "apache", f"apache (?:licence|licensed|lizenz|software {_LICENSE})"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}|identifier isc"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|identifier zlib"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("boost", "boost", f"boost software {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC_LICENSE}"),
    ("npl", "netscape", f"netscape {_PUBLIC_LICENSE}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common {_PUBLIC_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm {_PUBLIC_LICENSE}"),
    ("eupl", "european", f"european union {_PUBLIC_LICENSE}"),
    ("cecill", "cecill", f"cecill (?:free software )?{_LICENSE}|licence cecill"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified|under the|terms of the) artistic {_LICENSE}",
    ),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ubuntu-font", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("lppl", "latex", f"latex project {_PUBLIC_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("zpl", "zope", f"zope {_PUBLIC_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap {_PUBLIC_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:notice and |and document )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal {_PUBLIC_LICENSE}"),
    ("blue-oak", "oak", f"blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("polyform", "polyform", f"polyform (?:~ ){{1,2}}{_LICENSE}"),
    ("sspl", "server", f"server side {_PUBLIC_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("commons-clause", "clause", "commons clause"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", f"beer ware {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game", f"open game {_LICENSE}"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{_LICENSE}"),
    ("openrail", "openrail", "openrail(?: m)?"),
]

# Rights statements that do not identify a specific license.
_HINT_PATTERNS = [
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial",
        "for non commercial (?:use|purposes) only|not for commercial use",
    ),
    (
        "research-only",
        "research",
        "for (?:academic |non commercial )?research (?:use|purposes) only",
    ),
    ("no-data-mining", "mining", "(?:rights|those) for text and data mining"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("creative-commons", "commons", f"creative commons(?: {_LICENSE})?"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", f"under (?:the )?gpl|gpl {_LICENSE}d?"),
]

RULES = (
    *(LicenseRule(*rule, 1.0) for rule in _LICENSE_TEXT_PATTERNS),
    *(LicenseRule(*rule, 0.95) for rule in _VERSIONED_NAME_PATTERNS),
    *COMMON_NAME_RULES,
    *(LicenseRule(*rule, 0.8) for rule in _UNVERSIONED_NAME_PATTERNS),
    *(LicenseRule(*rule, 0.5) for rule in _HINT_PATTERNS),
)
