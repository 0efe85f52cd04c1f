"""Licenses that texts name, quote or declare.

Texts are reduced to lower-case words with single spaces between them, so rules need not care
for punctuation, line ends or case.  A rule is a regular expression with a plain keyword, and
only rules whose keyword occurs in a text are tried on it.  Rules are ordered: a declaration
says more than a sentence of the license, and that more than a name.  A finding inside another
of the same or a better rank is dropped, so "apache license version 2.0" is not reported as a
license without a version too.  The plain names of common license families always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x00-/:-`{-\x7f]+")
#: Families that count wherever their words stand: words and label.
FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Names of licenses: label, keyword, expression.  ``@3`` stands for version 3 in any spelling.
NAMES = """
    0bsd             | 0bsd          | 0bsd
    0bsd             | zero clause   | (?:bsd )?zero clause(?: bsd)?(?: license)?
    aal              | attribution a | attribution assurance license
    afl-3.0          | academic free | academic free license(?: @3)?
    agpl-3.0         | affero        | (?:gnu )?affero general public license(?: @3)?
    agpl-3.0         | agpl          | agpl(?: ?@3)?
    apache-1.1       | apache        | apache(?: software)?(?: license)? (?:version |v ?)?1 1
    apache-2.0       | apache        | apache(?: software)?(?: license)? @2
    apl-1.0          | adaptive pub  | adaptive public license(?: @1)?
    apsl-2.0         | apple public  | apple public source license(?: @2)?
    artistic-1.0     | artistic      | artistic license @1
    artistic-2.0     | artistic      | artistic license @2
    beerware         | beer          | beer ?ware(?: license)?
    bsd-2-clause     | bsd           | (?:simplified|freebsd|2 clause|two clause) bsd(?: license)?
    bsd-2-clause     | bsd 2         | bsd 2 clause(?: license)?
    bsd-3-clause     | bsd           | (?:new|revised|modified|3 clause|three clause) bsd(?: license)?
    bsd-3-clause     | bsd 3         | bsd 3 clause(?: license)?
    bsd-4-clause     | bsd           | (?:original|4 clause|four clause) bsd(?: license)?
    bsd-4-clause     | bsd 4         | bsd 4 clause(?: license)?
    bsd              | bsd           | bsd(?: style)? licen[cs]e
    bsl-1.0          | boost         | boost software license(?: @1)?
    busl-1.1         | business sou  | business source license(?: (?:version )?1 1)?
    catosl-1.1       | computer ass  | computer associates trusted open source license
    cc0-1.0          | cc0           | cc0(?: @1)?
    cc0-1.0          | creative comm | creative commons zero(?: @1)?
    cc-by-nc-nd-@    | cc by nc nd   | cc by nc nd(?: # 0)?
    cc-by-nc-sa-@    | cc by nc sa   | cc by nc sa(?: # 0)?
    cc-by-nc-@       | cc by nc      | cc by nc(?: # 0)?
    cc-by-nd-@       | cc by nd      | cc by nd(?: # 0)?
    cc-by-sa-@       | cc by sa      | cc by sa(?: # 0)?
    cc-by-@          | cc by         | cc by # 0
    cc-by-nc-nd-@    | creative comm | creative commons attribution non ?commercial no ?deriv(?:atives|s)?(?: # 0)?
    cc-by-nc-sa-@    | creative comm | creative commons attribution non ?commercial share ?alike(?: # 0)?
    cc-by-nc-@       | creative comm | creative commons attribution non ?commercial(?: # 0)?
    cc-by-nd-@       | creative comm | creative commons attribution no ?deriv(?:atives|s)?(?: # 0)?
    cc-by-sa-@       | creative comm | creative commons attribution share ?alike(?: # 0)?
    cc-by-@          | creative comm | creative commons attribution(?: # 0)?
    cddl-1.0         | cddl          | cddl(?: @1)?
    cddl-1.0         | common devel  | common development and distribution license(?: @1)?
    cecill-2.1       | cecill        | cecill(?: (?:version |v ?)?2 1)?
    cpal-1.0         | common publi  | common public attribution license(?: @1)?
    cpl-1.0          | common publi  | common public license(?: @1)?
    ecl-2.0          | educational   | educational community license(?: @2)?
    efl-2.0          | eiffel        | eiffel forum license(?: @2)?
    elastic-2.0      | elastic lic   | elastic license(?: @2)?
    epl-1.0          | eclipse       | eclipse public license @1
    epl-2.0          | eclipse       | eclipse public license @2
    eupl-1.2         | eupl          | eupl(?: (?:version |v ?)?1 2)?
    eupl-1.2         | european uni  | european union public licen[cs]e(?: (?:version |v ?)?1 2)?
    gfdl-1.3         | free docum    | (?:gnu )?free documentation license(?: (?:version |v ?)?1 3)?
    gfdl-1.3         | gfdl          | (?:gnu )?gfdl(?: (?:version |v ?)?1 3)?
    gpl-1.0          | gpl           | (?:gnu )?gpl ?@1
    gpl-2.0          | gpl           | (?:gnu )?gpl ?@2
    gpl-3.0          | gpl           | (?:gnu )?gpl ?@3
    gpl-1.0          | general publ  | (?:gnu )?general public license @1
    gpl-2.0          | general publ  | (?:gnu )?general public license @2
    gpl-3.0          | general publ  | (?:gnu )?general public license @3
    gpl              | gpl           | (?:gnu )?gpl
    hpnd             | historical p  | historical permission notice and disclaimer
    ipl-1.0          | ibm public    | ibm public license(?: @1)?
    isc              | isc license   | isc license
    json             | json license  | json license
    lgpl-2.1         | lgpl          | (?:gnu )?lgpl ?(?:version |v ?)?2 1
    lgpl-3.0         | lgpl          | (?:gnu )?lgpl ?@3
    lgpl-2.0         | library gen   | (?:gnu )?library general public license(?: @2)?
    lgpl-2.1         | lesser gene   | (?:gnu )?lesser general public license (?:version |v ?)?2 1
    lgpl-3.0         | lesser gene   | (?:gnu )?lesser general public license @3
    lgpl             | lesser gene   | (?:gnu )?lesser general public license
    lgpl             | lgpl          | (?:gnu )?lgpl
    lppl-1.3c        | latex proje   | latex project public license(?: (?:version |v ?)?1 3c?)?
    mit              | mit licen     | (?:the )?mit licen[cs]e
    mit              | expat         | expat license
    mit-0            | mit no attr   | mit no attribution(?: license)?
    mpl-1.1          | mozilla pub   | mozilla public license (?:version |v ?)?1 1
    mpl-2.0          | mozilla pub   | mozilla public license(?: @2)?
    mpl-2.0          | mpl           | mpl ?@2
    ms-pl            | microsoft pu  | microsoft public license
    ms-rl            | microsoft re  | microsoft reciprocal license
    mulanpsl-2.0     | mulan         | mulan permissive software license(?: @2)?
    nasa-1.3         | nasa open     | nasa open source agreement(?: (?:version |v ?)?1 3)?
    ncsa             | ncsa          | (?:university of illinois )?ncsa open source license
    odbl-1.0         | open databa   | open (?:data commons )?open database license(?: @1)?
    odbl-1.0         | odbl          | odbl(?: @1)?
    odc-by-1.0       | open data c   | open data commons attribution license(?: @1)?
    ofl-1.1          | open font     | (?:sil )?open font license(?: (?:version |v ?)?1 1)?
    openssl          | openssl       | openssl license
    osl-3.0          | open softwa   | open software license(?: @3)?
    php-3.01         | php license   | php license(?: (?:version |v ?)?3 01)?
    postgresql       | postgresql    | postgresql license
    proprietary      | commercial    | commercial license agreement
    psf-2.0          | python soft   | python software foundation license(?: @2)?
    public-domain    | public dom    | (?:released|placed|dedicated) (?:in|into|to) the public domain
    qpl-1.0          | q public      | q public license(?: @1)?
    ruby             | ruby license  | ruby license
    sspl-1.0         | server side   | server side public license(?: @1)?
    sleepycat        | sleepycat     | sleepycat license
    tcl              | tcl tk        | tcl tk license
    unicode-3.0      | unicode lic   | unicode license(?: @3)?
    unlicense        | unlicense     | (?:the )?unlicense
    upl-1.0          | universal pe  | universal permissive license(?: @1)?
    vim              | vim license   | vim license
    w3c              | w3c           | w3c software (?:notice and )?license
    wtfpl            | wtfpl         | wtfpl
    wtfpl            | do what the   | do what the fuck you want to public license
    zlib             | zlib          | zlib(?: libpng)? license
    zpl-2.1          | zope public   | zope public license(?: (?:version |v ?)?2 1)?
"""
#: Sentences that only a certain license or notice has: label, keyword, expression.
SENTENCES = """
    apache-2.0       | perpetual     | perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
    apache-2.0       | in complianc  | you may not use this file except in compliance with the license
    artistic-2.0     | standard ver  | distribute verbatim copies of the source form of the standard version
    bsd              | redistributi  | redistribution and use in source and binary forms with or without modification are permitted
    bsd-3-clause     | neither the   | neither the name of (?:the )?(?:[^ ]+ ){1,12}nor the names of its contributors may be used to endorse
    bsd-4-clause     | advertising   | all advertising materials mentioning features or use of this software must display
    bsl-1.0          | machine exec  | solely in the form of machine executable object code generated by a source language processor
    cc0-1.0          | affirmer      | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
    gpl              | free softwar  | this program is free software you can redistribute it and or modify it
    gpl              | fitness for   | without even the implied warranty of merchantability or fitness for a particular purpose see the gnu
    isc              | with or with  | permission to use copy modify and or distribute this software for any purpose with or without fee
    lgpl             | free softwar  | this library is free software you can redistribute it and or modify it
    mit              | free of char  | permission is hereby granted free of charge to any person obtaining a copy
    mpl-2.0          | source code   | this source code form is subject to the terms of the mozilla public license
    ofl-1.1          | font softwar  | the font software may be modified altered or added to
    proprietary      | written perm  | may not be reproduced (?:[^ ]+ ){0,12}without (?:the )?(?:prior )?written permission
    proprietary      | unauthorized  | unauthorized (?:copying|reproduction|distribution) (?:[^ ]+ ){0,8}is (?:strictly )?prohibited
    unlicense        | unencumbered  | this is free and unencumbered software released into the public domain
    wtfpl            | you just do   | you just do what the fuck you want to
    zlib             | misrepresent  | the origin of this software must not be misrepresented
"""
#: Ways to use a name, best first: what stands before it, and how sure the finding then is.
FORMS = [
    (r"spdx license identifiers? ", 1.0),
    (r"(?:licen[cs]ed|released|distributed|published|available|provided|covered|shared) (?:[^ ]+ ){0,3}?(?:under|by|with) "
     r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?", 0.95),
    (r"licen[cs]e (?:is )?(?:the )?", 0.8),
    (r"", 0.6),
]
SENTENCE = 0.9
FAMILY = 0.5
FOUND = "struct<start:bigint,end:bigint,label:string,family:boolean,score:double>"


def _rows(table: str) -> Iterator[tuple[str, str, str]]:
    for line in table.strip().splitlines():
        label, keyword, expression = (part.strip() for part in line.split("|", 2))
        yield label, keyword, expression


@cache
def rules() -> dict[str, list[tuple[float, str, re.Pattern]]]:
    """For each keyword, the rules to try where it occurs: score, label and expression.

    Every name gives one rule for each way to use it.  A higher score is a better rank.
    """
    out: dict[str, list[tuple[float, str, re.Pattern]]] = {}

    def add(score: float, label: str, keyword: str, expression: str) -> None:
        expression = re.sub(r"@(\d)", r"(?:version |v ?)?\1(?: 0)?", expression).replace("#", r"([1-4])")
        out.setdefault(keyword, []).append((score, label, re.compile(rf"(?<![^ ]){expression}(?: or later)?(?![^ ])")))

    for label, keyword, expression in _rows(SENTENCES):
        add(SENTENCE, label, keyword, expression)
    for label, keyword, expression in _rows(NAMES):
        for lead, score in FORMS:
            add(score, label, keyword, lead + f"(?:{expression})")
    return out


def outermost(findings: list[tuple[int, int, str, float]]) -> list[tuple[int, int, str, float]]:
    """Findings (start, end, label, score) that no other of at least their score contains.

    Of equal places the better finding stays, then the first label.
    """
    reach: dict[float, int] = {}
    kept = []
    for f in sorted(set(findings), key=lambda f: (f[0], -f[1], -f[3], f[2])):
        if all(end < f[1] for score, end in reach.items() if score >= f[3]):
            kept.append(f)
        reach[f[3]] = max(reach.get(f[3], 0), f[1])
    return kept


def license_findings(text: str) -> tuple[int, list[dict]]:
    """The number of words of a text, and its findings in order; places are word numbers."""
    words = WORD.findall(text)
    joined = " ".join(words)
    found = [
        (m.start(), m.end(), label.replace("-@", f"-{m[1]}.0" if "@" in label and m[1] else ""), score)
        for keyword, group in rules().items() if keyword in joined
        for score, label, expression in group for m in expression.finditer(joined)
    ]
    places = [(*f[:3], False, f[3]) for f in outermost(found)]
    for phrase, label in FAMILIES.items():
        if phrase in joined:
            places += [(m.start(), m.end(), label, True, FAMILY) for m in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", joined)]
    out, at, number = [], 0, 0
    for start, end, label, family, score in sorted(places):
        number, at = number + joined.count(" ", at, start), start
        length = joined.count(" ", start, end) + 1
        out.append({"start": number, "end": number + length, "label": label, "family": family, "score": score})
    return len(words), out


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words`` and ``licenses``, what the text says of them.

    Each finding has the numbers of its first word and of the word after it, a label, whether
    it is only the name of a family, and a score from 0 to 1 for how sure it is.  A null or
    empty text has none; repeated rows stay; other columns are left out.
    """
    kind = pa.list_(pa.struct([
        ("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("family", pa.bool_()), ("score", pa.float64()),
    ]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).cast(pa.binary())
            found = [license_findings((t.as_py() or b"").lower().decode()) for t in texts]  # bytes lower A to Z only
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([f for _, f in found], kind)],
                [id_col, "n_words", "licenses"],
            )

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(scan, f"`{id_col}` {dict(rows.dtypes)[id_col]}, n_words long, licenses array<{FOUND}>")
