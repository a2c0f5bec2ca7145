"""Signatures of software and content licences.

A signature is a regular expression over a text's lower-case words, joined by
single blanks: ``Apache License, Version 2.0`` reads ``apache license version 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """One signature; of two detections where one lies within the other, the lower priority number wins.

    Every text that ``pattern`` matches holds ``keyword``, a word or several words
    in a row.  The rarer it is, the fewer texts are searched for the pattern.
    """
    label: str
    priority: int
    confidence: float
    keyword: str
    pattern: str


#: Phrases that always count, whatever surrounds them.
BASE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: SPDX identifier -> (word that must occur, how the licence is named in prose).
NAMES = {
    "0BSD": ("zero", r"(?:bsd zero clause|zero clause bsd) license"),
    "AFL-3.0": ("academic", r"academic free license(?: version| v)? ?3(?: 0)?"),
    "AGPL-3.0": ("affero", r"(?:gnu )?affero general public license(?: version 3| v3)?"),
    "Apache-1.1": ("apache", r"apache (?:software )?license version 1 1"),
    "Apache-2.0": ("apache", r"apache (?:software )?license(?: version| v)? ?2(?: 0)?"),
    "APSL-2.0": ("apple", r"apple public source license(?: version 2(?: 0)?)?"),
    "Artistic-1.0": ("artistic", r"artistic license(?: version)? 1(?: 0)?"),
    "Artistic-2.0": ("artistic", r"artistic license(?: version)? 2(?: 0)?"),
    "Beerware": ("beer", r"beer ?ware license"),
    "BlueOak-1.0.0": ("blue", r"blue oak model license"),
    "BSD-2-Clause": ("bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) license"),
    "BSD-3-Clause": ("bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) license"),
    "BSD-4-Clause": ("bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd) license"),
    "BSL-1.0": ("boost", r"boost software license(?: version 1(?: 0)?)?"),
    "BUSL-1.1": ("business", r"business source license(?: version)?(?: 1 1)?"),
    "CC0-1.0": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "CDDL-1.0": ("distribution", r"common development and distribution license(?: version 1(?: 0)?)?"),
    "CECILL-2.1": ("cecill", r"cecill(?: free software)? license(?: agreement)?(?: version 2 1)?"),
    "CPAL-1.0": ("attribution", r"common public attribution license"),
    "CPL-1.0": ("common", r"common public license(?: version)?(?: 1 0)?"),
    "ECL-2.0": ("educational", r"educational community license(?: version 2 0)?"),
    "EFL-2.0": ("eiffel", r"eiffel forum license(?: version 2)?"),
    "Elastic-2.0": ("elastic", r"elastic license(?: 2 0| v2)?"),
    "EPL-1.0": ("eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    "EPL-2.0": ("eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    "EUPL-1.2": ("european", r"european union public licen[cs]e(?: version| v)?(?: ?1 2)?"),
    "FTL": ("freetype", r"freetype (?:project )?license"),
    "GFDL-1.3": ("documentation", r"(?:gnu )?free documentation license(?: version 1 [123])?"),
    "GPL-1.0": ("general", r"(?:gnu )?general public license(?: version| v) ?1(?: 0)?"),
    "GPL-2.0": ("general", r"(?:gnu )?general public license(?: version| v) ?2(?: 0)?"),
    "GPL-3.0": ("general", r"(?:gnu )?general public license(?: version| v) ?3(?: 0)?"),
    "HPND": ("permission", r"historical permission notice and disclaimer"),
    "ICU": ("icu", r"icu license"),
    "IJG": ("jpeg", r"independent jpeg group s? ?license"),
    "IPL-1.0": ("ibm", r"ibm public license(?: version 1 0)?"),
    "ISC": ("isc", r"isc license"),
    "JSON": ("json", r"json license"),
    "LGPL-2.0": ("library", r"(?:gnu )?library general public license(?: version 2)?"),
    "LGPL-2.1": ("lesser", r"(?:gnu )?lesser general public license(?: version| v) ?2 1"),
    "LGPL-3.0": ("lesser", r"(?:gnu )?lesser general public license(?: version| v) ?3(?: 0)?"),
    "Libpng": ("libpng", r"libpng license"),
    "LPPL-1.3c": ("latex", r"latex project public license(?: version 1 3c?)?"),
    "MIT": ("mit", r"mit license"),
    "MIT-0": ("attribution", r"mit no attribution(?: license)?"),
    "MPL-1.1": ("mozilla", r"mozilla public license(?: version| v)? ?1(?: [01])?"),
    "MPL-2.0": ("mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    "MS-PL": ("microsoft", r"microsoft public license"),
    "MS-RL": ("microsoft", r"microsoft reciprocal license"),
    "MulanPSL-2.0": ("mulan", r"mulan (?:psl|permissive software license)(?: v2| version 2)?"),
    "NCSA": ("ncsa", r"(?:university of illinois )?ncsa open source license"),
    "NPL-1.1": ("netscape", r"netscape public license(?: version 1 1)?"),
    "ODbL-1.0": ("database", r"(?:odc )?open database license(?: odbl)?(?: v1 0)?"),
    "ODC-By-1.0": ("data", r"open data commons attribution license"),
    "OFL-1.1": ("font", r"(?:sil )?open font license(?: version 1 1)?"),
    "OpenSSL": ("openssl", r"openssl license"),
    "OSL-3.0": ("open", r"open software license(?: version| v)? ?3(?: 0)?"),
    "PDDL-1.0": ("public", r"public domain dedication and license"),
    "PHP-3.01": ("php", r"php license(?: version)?(?: 3 01)?"),
    "PostgreSQL": ("postgresql", r"postgresql license"),
    "PSF-2.0": ("python", r"python software foundation license(?: version 2)?"),
    "QPL-1.0": ("q", r"q public license(?: version 1 0)?"),
    "Ruby": ("ruby", r"ruby s? ?license"),
    "Sleepycat": ("sleepycat", r"sleepycat license"),
    "SSPL-1.0": ("side", r"server side public license(?: version 1| v1)?"),
    "SISSL": ("sun", r"sun industry standards source license"),
    "TCL": ("tcl", r"tcl tk license"),
    "Unicode-DFS-2016": ("unicode", r"unicode (?:inc )?license agreement"),
    "Unlicense": ("unlicense", r"(?:the )?unlicense"),
    "UPL-1.0": ("universal", r"universal permissive license(?: version| v)?(?: ?1 0)?"),
    "Vim": ("vim", r"vim license"),
    "W3C": ("w3c", r"w3c software (?:notice and )?license"),
    "WTFPL": ("wtfpl", r"wtfpl(?: version 2)?"),
    "X11": ("x11", r"x11 license"),
    "Zend-2.0": ("zend", r"zend engine license"),
    "Zlib": ("zlib", r"zlib(?: libpng)? license"),
    "ZPL-2.1": ("zope", r"zope public license(?: version)?(?: 2 1)?"),
}

#: Sentences that only the named licence's own text or header holds.
SENTENCES = {
    "AGPL-3.0": ("affero", r"free software foundation either version 3 of the affero"),
    "Apache-2.0": ("compliance", r"you may not use this file except in compliance with the license"),
    "BSD-2-Clause": ("redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    "BSD-3-Clause": ("endorse", r"may be used to endorse or promote products derived from this software"),
    "BSD-4-Clause": ("advertising", r"all advertising materials mentioning features or use of this software"),
    "BSL-1.0": ("permission", r"permission is hereby granted free of charge to any person or organization"),
    "CC0-1.0": ("waived", r"has waived all copyright and related or neighboring rights"),
    "EPL-2.0": ("eclipse", r"made available under the terms of the eclipse public license"),
    "GPL-2.0": ("either", r"foundation either version 2 of the license or(?: at your option)? any later version"),
    "GPL-3.0": ("either", r"foundation either version 3 of the license or(?: at your option)? any later version"),
    "ISC": ("permission", r"permission to use copy modify and or distribute this software for any purpose"),
    "LGPL-2.1": ("lesser", r"terms of the gnu lesser general public license as published"),
    "MIT": ("permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    "MPL-2.0": ("mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    "OFL-1.1": ("font", r"this font software is licensed under the sil open font license"),
    "Unlicense": ("unencumbered", r"free and unencumbered software released into the public domain"),
    "Zlib": ("misrepresented", r"the origin of this software must not be misrepresented"),
}

#: Short forms used in licence fields and headers ("licensed under GPLv3").
SHORT = {
    "AGPL-3.0": r"agpl ?v?3(?: 0)?", "Apache-2.0": r"(?:apache|asl) ?v?2(?: 0)?", "BSD": r"bsd",
    "GPL-2.0": r"gpl ?v?2(?: 0)?", "GPL-3.0": r"gpl ?v?3(?: 0)?", "LGPL-2.1": r"lgpl ?v?2 1",
    "LGPL-3.0": r"lgpl ?v?3(?: 0)?", "MIT": r"mit", "MPL-2.0": r"mpl ?v?2(?: 0)?",
}

CC_TERMS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CC_WORDS = {"BY": "attribution", "SA": "share ?alike", "NC": "non ?commercial", "ND": "no ?deriv(?:ative|ativ)?(?:e)?s?(?: works)?"}


def _words(identifier: str) -> str:
    """An identifier as the words it splits into."""
    return identifier.lower().replace("-", " ").replace(".", " ")


def license_rules() -> list[Rule]:
    """Every signature, most specific kind first.

    Identifier tags outrank sentences of a licence text, those outrank names
    with a version, and short forms come last.
    """
    rules = []
    creative = [f"CC-{terms}-{version}" for terms in CC_TERMS for version in CC_VERSIONS]
    for label in [*NAMES, *creative]:
        rules.append(Rule(label, 1, 1.0, "spdx", rf"spdx license identifier {_words(label)}(?: only| or later)?"))
    for label, (keyword, pattern) in SENTENCES.items():
        rules.append(Rule(label, 2, 0.95, keyword, pattern))
    for label, (keyword, pattern) in NAMES.items():
        rules.append(Rule(label, 3, 0.9, keyword, pattern))
    for label in creative:
        terms, version = label.removeprefix("CC-").rsplit("-", 1)
        spelled = " ".join(CC_WORDS[t] for t in terms.split("-"))
        rules.append(Rule(label, 3, 0.9, "cc by", rf"cc {_words(terms)} {_words(version)}"))
        rules.append(Rule(label, 3, 0.9, "commons", rf"creative commons {spelled} {_words(version)}"))
    for label, pattern in SHORT.items():
        rules.append(Rule(label, 4, 0.7, "licen", rf"licen[sc]ed? (?:under )?(?:the )?(?:terms of )?(?:the )?{pattern}"))
    return rules
