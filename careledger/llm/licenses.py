"""License detection with ordered signature rules, in Spark expressions only.

Every license has signatures of three kinds: its SPDX identifier after a tag,
its address, and its name or a sentence of its text.  A rule runs only on
texts that contain all of its keywords, each of which is a single word that
every match holds.  Where detections overlap, one that lies
within another's span is dropped if the other is longer or its rule comes
first, so "GNU Lesser General Public License" is not also reported as the
General Public License.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"  # digits, lower-case letters and everything outside ASCII
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose places are counted, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label; SPDX identifier; keywords of the address and its pattern; keywords of the name and its pattern.
# Texts are lower-cased, and a space in a pattern stands for any white space.  Special licenses come first.
LICENSES = [
    ("agpl-3.0", r"agpl-3\.0(-only|-or-later)?\+?", "gnu.org", r"gnu\.org/licenses/agpl(-3\.0)?", "affero", r"(gnu )?affero general public license,?( (version|v)\.? ?3(\.0)?)?"),
    ("agpl-1.0", r"agpl-1\.0(-only|-or-later)?", "affero.org", r"affero\.org/oagpl", "affero", r"affero general public license,? (version|v)\.? ?1"),
    ("lgpl-3.0", r"lgpl-3\.0(-only|-or-later)?\+?", "gnu.org", r"gnu\.org/licenses/lgpl(-3\.0)?", "lesser", r"(gnu )?lesser general public license,? (version|v)\.? ?3(\.0)?"),
    ("lgpl-2.1", r"lgpl-2\.1(-only|-or-later)?\+?", "gnu.org", r"gnu\.org/licenses/(old-licenses/)?lgpl-2\.1", "lesser", r"(gnu )?lesser general public license,? (version|v)\.? ?2\.1"),
    ("lgpl", r"lgpl", "gnu.org", r"gnu\.org/copyleft/lesser", "lesser", r"(gnu )?lesser general public license"),
    ("lgpl-2.0", r"lgpl-2\.0(-only|-or-later)?\+?", "gnu.org", r"gnu\.org/licenses/(old-licenses/)?lgpl-2\.0", "library general license", r"(gnu )?library general public license"),
    ("gpl-3.0", r"gpl-3\.0(-only|-or-later)?\+?", "gnu.org", r"gnu\.org/licenses/gpl(-3\.0)?", "general public license", r"(gnu )?general public license,? (version|v)\.? ?3(\.0)?"),
    ("gpl-2.0", r"gpl-2\.0(-only|-or-later)?\+?", "gnu.org", r"gnu\.org/licenses/(old-licenses/)?gpl-2\.0", "general public license", r"(gnu )?general public license,? (version|v)\.? ?2(\.0)?"),
    ("gpl-1.0", r"gpl-1\.0(-only|-or-later)?\+?", "gnu.org", r"gnu\.org/licenses/(old-licenses/)?gpl-1\.0", "general public license", r"(gnu )?general public license,? (version|v)\.? ?1(\.0)?"),
    ("gfdl-1.3", r"gfdl-1\.3(-only|-or-later)?", "gnu.org", r"gnu\.org/licenses/fdl(-1\.3)?", "free documentation license", r"(gnu )?free documentation license,? (version|v)\.? ?1\.3"),
    ("gfdl-1.2", r"gfdl-1\.2(-only|-or-later)?", "gnu.org", r"gnu\.org/licenses/(old-licenses/)?fdl-1\.2", "free documentation license", r"(gnu )?free documentation license,? (version|v)\.? ?1\.2"),
    ("apache-2.0", r"apache-2\.0", "apache.org", r"apache\.org/licenses/license-2\.0", "apache", r"apache( software)? license,? ?(version|v)?\.? ?2(\.0)?"),
    ("apache-1.1", r"apache-1\.1", "apache.org", r"apache\.org/licenses/license-1\.1", "apache", r"apache( software)? license,? ?(version|v)?\.? ?1\.1"),
    ("apache-1.0", r"apache-1\.0", "apache.org", r"apache\.org/licenses/license-1\.0", "apache", r"apache( software)? license,? ?(version|v)?\.? ?1\.0"),
    ("mit-0", r"mit-0", "mit-0", r"github\.com/aws/mit-0|opensource\.org/licen[sc]es?/mit-0", "no attribution", r"mit no attribution( license)?"),
    ("mit", r"mit", "opensource.org", r"opensource\.org/licen[sc]es?/mit", "permission is hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", r"isc", "opensource.org", r"opensource\.org/licen[sc]es?/isc", "isc licen", r"isc licen[sc]e"),
    ("bsd-4-clause", r"bsd-4-clause", "bsd-4", r"spdx\.org/licenses/bsd-4-clause", "bsd", r"(4|four)[- ]clause bsd|bsd[- ](4|four)[- ]clause|original bsd license"),
    ("bsd-3-clause", r"bsd-3-clause", "opensource.org", r"opensource\.org/licen[sc]es?/bsd-3-clause", "bsd", r"(3|three)[- ]clause bsd|bsd[- ](3|three)[- ]clause|(new|modified|revised) bsd license"),
    # "Simplified license" means this one only where the text also says BSD.
    ("bsd-2-clause", r"bsd-2-clause", "opensource.org", r"opensource\.org/licen[sc]es?/bsd-2-clause", "bsd", r"(2|two)[- ]clause bsd|bsd[- ](2|two)[- ]clause|(simplified|freebsd) (bsd )?license"),
    ("0bsd", r"0bsd", "0bsd", r"opensource\.org/licen[sc]es?/0bsd", "clause bsd", r"(zero|0)[- ]clause bsd"),
    ("bsd", r"bsd", "opensource.org", r"opensource\.org/licen[sc]es?/bsd-license", "bsd", r"bsd(-style)? licen[sc]ed?"),
    ("mpl-2.0", r"mpl-2\.0", "mozilla.org", r"mozilla\.org/(en-us/)?mpl/2\.0", "mozilla", r"mozilla public license,? (version|v)?\.? ?2(\.0)?"),
    ("mpl-1.1", r"mpl-1\.1", "mozilla.org", r"mozilla\.org/(en-us/)?mpl/1\.1", "mozilla", r"mozilla public license,? (version|v)?\.? ?1\.1"),
    ("mpl-1.0", r"mpl-1\.0", "mozilla.org", r"mozilla\.org/(en-us/)?mpl/1\.0", "mozilla", r"mozilla public license,? (version|v)?\.? ?1\.0"),
    ("epl-2.0", r"epl-2\.0", "eclipse.org", r"eclipse\.org/legal/epl-2\.0|eclipse\.org/legal/epl-v20", "eclipse", r"eclipse public license,? ?-? ?(version|v)?\.? ?2(\.0)?"),
    ("epl-1.0", r"epl-1\.0", "eclipse.org", r"eclipse\.org/legal/epl-v10", "eclipse", r"eclipse public license,? ?-? ?(version|v)?\.? ?1(\.0)?"),
    ("edl-1.0", r"edl-1\.0", "eclipse.org", r"eclipse\.org/org/documents/edl-v10", "eclipse", r"eclipse distribution license"),
    ("cddl-1.1", r"cddl-1\.1", "cddl", r"glassfish\.java\.net/public/cddl\+gpl_1_1", "common development license", r"common development and distribution license( \(cddl\))?,? (version|v)?\.? ?1\.1"),
    ("cddl-1.0", r"cddl-1\.0", "cddl", r"opensource\.org/licen[sc]es?/cddl-?1?(\.0)?", "common development license", r"common development and distribution license"),
    ("cpl-1.0", r"cpl-1\.0", "cpl", r"opensource\.org/licen[sc]es?/cpl1?\.0", "common public license", r"common public license"),
    ("eupl-1.2", r"eupl-1\.2", "europa.eu", r"joinup\.ec\.europa\.eu/\S*eupl\S*1\.?2", "european union public", r"european union public licen[sc]e,? (version|v)?\.? ?1\.2"),
    ("eupl-1.1", r"eupl-1\.1", "europa.eu", r"joinup\.ec\.europa\.eu/\S*eupl\S*1\.?1", "european union public", r"european union public licen[sc]e"),
    ("cecill-2.1", r"cecill-2\.1", "cecill.info", r"cecill\.info/licences/licence_cecill_v2\.1", "cecill", r"cecill( free software)? licen[sc]e"),
    ("cecill-b", r"cecill-b", "cecill.info", r"cecill\.info/licences/licence_cecill-b", "cecill-b", r"cecill-b( free software)? licen[sc]e"),
    ("cecill-c", r"cecill-c", "cecill.info", r"cecill\.info/licences/licence_cecill-c", "cecill-c", r"cecill-c( free software)? licen[sc]e"),
    ("cc0-1.0", r"cc0-1\.0", "creativecommons.org", r"creativecommons\.org/publicdomain/zero/1\.0", "cc0", r"cc0( 1\.0)?( universal)?"),
    ("cc-pdm-1.0", r"cc-pdm-1\.0", "creativecommons.org", r"creativecommons\.org/publicdomain/mark/1\.0", "public domain mark", r"public domain mark( 1\.0)?"),
    ("cc-by-nc-nd-4.0", r"cc-by-nc-nd-4\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-nd/4\.0", "nc-nd", r"cc[- ]by-nc-nd[- ]4\.0"),
    ("cc-by-nc-nd-3.0", r"cc-by-nc-nd-3\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-nd/3\.0", "nc-nd", r"cc[- ]by-nc-nd[- ]3\.0"),
    ("cc-by-nc-sa-4.0", r"cc-by-nc-sa-4\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-sa/4\.0", "nc-sa", r"cc[- ]by-nc-sa[- ]4\.0"),
    ("cc-by-nc-sa-3.0", r"cc-by-nc-sa-3\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-sa/3\.0", "nc-sa", r"cc[- ]by-nc-sa[- ]3\.0"),
    ("cc-by-nc-4.0", r"cc-by-nc-4\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc/4\.0", "by-nc", r"cc[- ]by-nc[- ]4\.0"),
    ("cc-by-nc-3.0", r"cc-by-nc-3\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc/3\.0", "by-nc", r"cc[- ]by-nc[- ]3\.0"),
    ("cc-by-nd-4.0", r"cc-by-nd-4\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nd/4\.0", "by-nd", r"cc[- ]by-nd[- ]4\.0"),
    ("cc-by-nd-3.0", r"cc-by-nd-3\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nd/3\.0", "by-nd", r"cc[- ]by-nd[- ]3\.0"),
    ("cc-by-sa-4.0", r"cc-by-sa-4\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-sa/4\.0", "4.0", r"(creative commons )?attribution-sharealike 4\.0|cc[- ]by-sa[- ]4\.0"),
    ("cc-by-sa-3.0", r"cc-by-sa-3\.0", "creativecommons.org", r"creativecommons\.org/licenses/by-sa/3\.0", "by-sa", r"cc[- ]by-sa[- ]3\.0"),
    ("cc-by-4.0", r"cc-by-4\.0", "creativecommons.org", r"creativecommons\.org/licenses/by/4\.0", "4.0", r"(creative commons )?attribution 4\.0( international)?|cc[- ]by[- ]4\.0"),
    ("cc-by-3.0", r"cc-by-3\.0", "creativecommons.org", r"creativecommons\.org/licenses/by/3\.0", "3.0", r"(creative commons )?attribution 3\.0( unported)?|cc[- ]by[- ]3\.0"),
    ("unlicense", r"unlicense", "unlicense.org", r"unlicense\.org", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", r"wtfpl", "wtfpl.net", r"wtfpl\.net", "what the fuck", r"do what the fuck you want to public license"),
    ("zlib", r"zlib", "zlib", r"zlib\.net/zlib_license|opensource\.org/licen[sc]es?/zlib", "zlib", r"zlib(/libpng)? license"),
    ("bsl-1.0", r"bsl-1\.0", "boost.org", r"boost\.org/license_1_0", "boost", r"boost software license"),
    ("busl-1.1", r"busl-1\.1", "mariadb.com", r"mariadb\.com/bsl11", "business source", r"business source license( 1\.1)?"),
    ("sspl-1.0", r"sspl-1\.0", "mongodb.com", r"mongodb\.com/licensing/server-side-public-license", "server side public", r"server side public license"),
    ("elastic-2.0", r"elastic-2\.0", "elastic.co", r"elastic\.co/licensing/elastic-license", "elastic license", r"elastic license( 2\.0)?"),
    ("artistic-2.0", r"artistic-2\.0", "perlfoundation.org", r"perlfoundation\.org/artistic[-_]license[-_]2[-_.]0", "artistic", r"artistic license,? (version|v)?\.? ?2(\.0)?"),
    ("artistic-1.0", r"artistic-1\.0(-perl|-cl8)?", "opensource.org", r"opensource\.org/licen[sc]es?/artistic-license", "artistic", r"(the )?artistic license"),
    ("ofl-1.1", r"ofl-1\.1", "scripts.sil.org", r"scripts\.sil\.org/ofl", "open font", r"(sil )?open font license"),
    ("psf-2.0", r"(psf|python)-2\.0", "python.org", r"docs\.python\.org/\S*license", "python software", r"python software foundation license"),
    ("php-3.01", r"php-3\.01?", "php.net", r"php\.net/license", "php license", r"php license"),
    ("postgresql", r"postgresql", "postgresql.org", r"postgresql\.org/about/licen[cs]e", "postgresql licen", r"postgresql licen[cs]e"),
    ("openssl", r"openssl", "openssl.org", r"openssl\.org/source/license", "openssl", r"openssl license"),
    ("ncsa", r"ncsa", "opensource.org", r"opensource\.org/licen[sc]es?/ncsa", "ncsa", r"(university of illinois/)?ncsa open source license"),
    ("ms-pl", r"ms-pl", "ms-pl", r"opensource\.org/licen[sc]es?/ms-pl|microsoft\.com/\S*ms-pl", "microsoft public", r"microsoft public license"),
    ("ms-rl", r"ms-rl", "opensource.org", r"opensource\.org/licen[sc]es?/ms-rl", "microsoft reciprocal", r"microsoft reciprocal license"),
    ("odbl-1.0", r"odbl-1\.0", "opendatacommons.org", r"opendatacommons\.org/licenses/odbl", "open database", r"open database license"),
    ("odc-by-1.0", r"odc-by-1\.0", "opendatacommons.org", r"opendatacommons\.org/licenses/by", "open data commons", r"open data commons attribution license"),
    ("pddl-1.0", r"pddl-1\.0", "opendatacommons.org", r"opendatacommons\.org/licenses/pddl", "public domain dedication", r"public domain dedication and licen[sc]e"),
    ("osl-3.0", r"osl-3\.0", "opensource.org", r"opensource\.org/licen[sc]es?/osl-3\.0", "open software licen", r"open software licen[sc]e"),
    ("afl-3.0", r"afl-3\.0", "opensource.org", r"opensource\.org/licen[sc]es?/afl-3\.0", "academic free", r"academic free licen[sc]e"),
    ("upl-1.0", r"upl-1\.0", "oracle.com", r"oss\.oracle\.com/licenses/upl", "universal permissive", r"universal permissive license"),
    ("proprietary", r"licenseref-proprietary", "all-rights", r"all-rights-reserved", "all rights reserved", r"all rights reserved"),
]
# Short names: label, keyword and pattern, in the same terms.
SHORT_NAMES = [
    ("agpl-3.0", "agpl", r"agpl(-| )?v? ?3(\.0)?"),
    ("lgpl-3.0", "lgpl", r"lgpl(-| )?v? ?3(\.0)?"),
    ("lgpl-2.1", "lgpl", r"lgpl(-| )?v? ?2\.1"),
    ("gpl-3.0", "gpl", r"gpl(-| )?v? ?3(\.0)?"),
    ("gpl-2.0", "gpl", r"gpl(-| )?v? ?2(\.0)?"),
    ("apache-2.0", "apache", r"apache(-| )v?2(\.0)?"),
    ("mpl-2.0", "mpl", r"mpl(-| )?v? ?2(\.0)?"),
    ("epl-2.0", "epl", r"epl(-| )?v? ?2(\.0)?"),
]
KINDS = {"tag": 1.0, "address": 0.95, "name": 0.9, "short name": 0.85}  # how sure a detection of each kind is
END = r"(?![a-z0-9]|[-.][0-9])"  # after an address, which a longer one could continue


def rules() -> list[dict]:
    """The signature rules in order of priority: identifiers, then addresses, then names."""
    # An identifier can be any part of the expression after the tag, such as "(MIT OR Apache-2.0)".
    tagged = r"(?<![\w.+-])(?={0})(?<=spdx-license-identifier:[ \t\w.+()-]{{0,200}})(?:{0})(?![\w.+-])"
    named = lambda pattern: rf"(?<!\w)(?:{pattern})(?!\w)".replace("[- ]", "(-| )").replace(" ", r"\s+").replace(r"\s+?", r"\s*")
    kinds = {
        "tag": [(label, "spdx-license-identifier", tagged.format(identifier)) for label, identifier, *_ in LICENSES],
        "address": [(label, keywords, f"(?:{pattern}){END}") for label, _, keywords, pattern, *_ in LICENSES],
        "name": [(label, keywords, named(pattern)) for label, *_, keywords, pattern in LICENSES],
        "short name": [(label, keywords, named(pattern)) for label, keywords, pattern in SHORT_NAMES],
    }
    found = [(label, kind, keywords, pattern) for kind, group in kinds.items() for label, keywords, pattern in group]
    return [
        {"place": place, "label": label, "sure": KINDS[kind], "keywords": keywords.split(), "pattern": pattern}
        for place, (label, kind, keywords, pattern) in enumerate(found)
    ]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in a number of passes that grows with the logarithm of their count."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def further(totals: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(totals, lambda x, at: combine(x, F.coalesce(F.get(totals, at - back), F.lit(0))))

    return F.aggregate(passes, values, further)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, rule: Column) -> Column:
    """Start and end of every match of a rule, from the lengths of the matches and of what lies between them."""
    between = F.transform(F.split(text, rule["pattern"], -1), lambda x: F.length(x))
    matches = F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda x: F.length(x))

    def placed(found: Column) -> Column:
        steps = F.transform(found["matches"], lambda _, k: F.get(found["between"], k) + F.coalesce(F.get(found["matches"], k - 1), F.lit(0)))
        starts = _running(steps, lambda a, b: a + b)
        return _once(starts, lambda starts: F.transform(found["matches"], lambda length, k: F.struct(
            F.get(starts, k).alias("start"), (F.get(starts, k) + length).alias("end"), rule["place"].alias("place"), rule["label"].alias("label"), rule["sure"].alias("sure")
        )))

    return _once(F.struct(between.alias("between"), matches.alias("matches")), placed)


def detections(text: Column) -> Column:
    """The detections in a lower-cased text that no other suppresses: ``start``, ``end``, ``place``, ``label``, ``sure``."""
    table = F.from_json(F.lit(json.dumps(rules())), "array<struct<place: int, label: string, sure: double, keywords: array<string>, pattern: string>>")
    found = F.flatten(F.transform(F.filter(table, lambda rule: F.forall(rule["keywords"], lambda x: F.contains(text, x))), lambda rule: _spans(text, rule)))
    # In this order whatever suppresses a detection comes before it, so it is enough to know how far those before it reach.
    ordered = F.array_sort(F.transform(found, lambda x: F.struct(x["start"], (-x["end"]).alias("back"), x["place"], x.alias("found"))))

    def unsuppressed(rows: Column) -> Column:
        reach = _running(F.transform(rows, lambda x: x["found"]["end"]), F.greatest)
        kept = _once(reach, lambda reach: F.filter(rows, lambda x, k: F.coalesce(F.get(reach, k - 1), F.lit(-1)) < x["found"]["end"]))
        return F.transform(kept, lambda x: x["found"])

    return _once(ordered, unsuppressed)


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with what their whole texts say about licenses.

    ``n_words`` counts words; ``n_base`` the places of :data:`PHRASES`, and
    ``first_word`` and ``last_word`` are the smallest and largest word at which
    one starts, from 0.  ``base_labels`` and ``labels`` list the phrases' labels
    and those of all detections, sorted and joined by commas.  ``score`` is the
    surest detection's.  A text that names no license, or is null, has empty
    labels and score 0.  Columns of these names are replaced.
    """
    phrase = "|".join(x.replace(" ", GAP) for x in PHRASES)
    phrase = f"(?<!{WORD})(?:{phrase})(?!{WORD})"
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    words = lambda x: F.regexp_count(x, F.lit(f"{WORD}+"))
    places = F.when(F.contains("_lower", F.lit("license")), F.regexp_extract_all("_lower", F.lit(phrase), F.lit(0))).otherwise(F.array().cast("array<string>"))
    before = F.split("_lower", phrase, 2)[0]
    after = F.element_at(F.split("_lower", phrase, -1), -1)
    base = F.array_distinct(F.transform("_places", lambda x: F.coalesce(*[F.when(x.startswith(p.split()[0]), label) for p, label in PHRASES.items()])))
    hinted = F.lit(False)
    for keywords in sorted({tuple(rule["keywords"]) for rule in rules()}):
        hinted = hinted | reduce(and_, [F.contains("_lower", F.lit(x)) for x in keywords])
    kind = "array<struct<start: int, end: int, place: int, label: string, sure: double>>"
    named = documents.withColumn("_lower", lower).withColumn("_places", places).withColumn("_found", F.when(hinted, detections(F.col("_lower"))).otherwise(F.array().cast(kind)))
    any_place = F.size("_places") > 0
    sure = F.greatest(F.array_max(F.transform("_found", lambda x: x["sure"])), F.when(any_place, F.lit(KINDS["name"])), F.lit(0.0))
    return (
        named.withColumn("n_words", words(F.col("_lower")).cast("long"))
        .withColumn("n_base", F.size("_places").cast("long"))
        .withColumn("first_word", F.when(any_place, words(before)).cast("long"))
        .withColumn("last_word", F.when(any_place, F.col("n_words") - words(after) - words(F.element_at("_places", -1))).cast("long"))
        .withColumn("base_labels", F.array_join(F.array_sort(base), ","))
        .withColumn("labels", F.array_join(F.array_sort(F.array_union(base, F.transform("_found", lambda x: x["label"]))), ","))
        .withColumn("score", sure)
        .drop("_lower", "_places", "_found")
    )
