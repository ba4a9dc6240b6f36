"""Licences of files: TF-IDF similarity to templates, then inheritance by folder."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name
from tidemark.llm.words import PUNCTUATION, WHITE, Alphabet, chunks, find_words, sums_by_text
from tidemark.operators.relational import bounded_broadcast
from tidemark.sources.tables import stored

ALPHABET = Alphabet(WHITE + PUNCTUATION)



class Template(NamedTuple):
    """A notice by SPDX identifier.  Close relatives differ in few words, so a text
    must hold all of ``needs`` and none of ``lacks`` (in :func:`plain` form)."""

    name: str
    text: str
    needs: tuple[str, ...] = ()
    lacks: tuple[str, ...] = ()


def _gnu_templates() -> list[Template]:
    """Title, short notice and header of each GNU licence and version."""
    found = []
    for short, kind, dates in (("GPL", "", {"2.0": "June 1991", "3.0": "29 June 2007"}),
                               ("LGPL", "Lesser ", {"2.1": "February 1999", "3.0": "29 June 2007"}),
                               ("AGPL", "Affero ", {"3.0": "19 November 2007"})):
        for version, date in dates.items():
            number, title = version.removesuffix(".0"), f"GNU {kind}General Public License"
            needs = (f"{kind.lower()}general public license", f"version {number}")
            lacks = tuple(k for k in ("lesser", "affero") if k not in kind.lower())
            only = (f"{short}-{version}-only", f"{short}-{version}-or-later")
            found += [
                Template(only[0], f"{title} Version {number}, {date}", needs, (*lacks, "later version")),
                Template(only[0], f"This work is licensed under the {title}, version {number}.", needs, (*lacks, "later version")),
                Template(only[1], "This program is free software: you can redistribute it and/or modify it under the terms of the "
                                  f"{title} as published by the Free Software Foundation, either version {number} of the License, "
                                  "or (at your option) any later version.", (*needs, "later version"), lacks)]
    return found


def _creative_commons_templates() -> list[Template]:
    """Long and short notice of each Creative Commons 4.0 licence."""
    words, found = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}, []
    for terms in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")):
        name = "-".join(("CC-BY", *terms, "4.0"))
        others = [t for t in words if t not in terms]
        found += [
            Template(name, f"This work is licensed under a Creative Commons {'-'.join(('Attribution', *(words[t] for t in terms)))} 4.0 International License.",
                     ("attribution", "4.0", *(words[t].lower() for t in terms)), tuple(words[t].lower() for t in others)),
            Template(name, f"Licensed under CC {'-'.join(('BY', *terms))} 4.0.", ("cc by " + "".join(f"{t.lower()} " for t in terms) + "4.0",))]
    return found


BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
       "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
       "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
       "following disclaimer in the documentation and/or other materials provided with the distribution.")

#: Public licence notices as headers and licence files carry them.
TEMPLATES = [
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ("apache", "2.0")),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                           "in compliance with the License. You may obtain a copy of the License at "
                           "http://www.apache.org/licenses/LICENSE-2.0", ("apache", "2.0")),
    Template("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", ("apache", "2.0")),
    Template("MIT", "Released under the MIT License.", ("mit license",)),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files (the \"Software\"), to deal in the Software without restriction", ("free of charge", "restriction")),
    Template("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                    "provided that the above copyright notice and this permission notice appear in all copies.", ("with or without fee", "permission notice")),
    Template("BSD-2-Clause", BSD, ("source and binary forms", "binary form must reproduce"), ("neither the name",)),
    Template("BSD-3-Clause", f"{BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                             "products derived from this software without specific prior written permission.",
             ("source and binary forms", "neither the name"), ("advertising materials",)),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", ("mozilla public license", "2.0")),
    Template("MPL-2.0", "Mozilla Public License Version 2.0", ("mozilla public license", "2.0")),
    Template("Unlicense", "This is free and unencumbered software released into the public domain.", ("unencumbered",)),
    *_gnu_templates(), *_creative_commons_templates(),
]


def plain(text: bytes) -> str:
    """Lower-case words and version numbers parted by single spaces."""
    words = re.sub(r"[^a-z0-9.]+", " ", text.decode("utf-8", "ignore").lower())
    return f" {' '.join(re.sub(r'[.](?![0-9])', ' ', words).split())} "


LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].+)?$"
#: A notice file may hold other things than a licence.
NOTICE_FILE = r"(?i)^notice([.-].+)?$"


class Notices(NamedTuple):
    """Template vectors over their own words, scaled to length 1."""

    templates: list[Template]
    words: np.ndarray  # sorted hashes
    idf: np.ndarray
    vectors: np.ndarray  # word, template
    unknown_idf: float

    def best(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's most similar template and the cosine, over its lines,
        its paragraphs and the whole text."""
        template, cosine = np.zeros(len(bounds) - 1, np.int64), np.zeros(len(bounds) - 1)
        breaks = np.flatnonzero(data == 10) + 1
        double = breaks[1:][np.diff(breaks) == 1] if len(breaks) > 1 else breaks[:0]
        for cuts in (breaks, double, breaks[:0]):
            parts = np.unique(np.concatenate([bounds, cuts]))
            found = find_words(data, parts, ALPHABET)
            part = found.owner()
            order = np.lexsort((found.hashes, part))
            hashes, part = found.hashes[order], part[order]
            new = np.flatnonzero((np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0) | (np.diff(part, prepend=-1) != 0))
            times, hashes, part = np.diff(np.append(new, len(hashes))), hashes[new], part[new]
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[place] == hashes
            weight = times * np.where(known, self.idf[place], self.unknown_idf)
            length = np.sqrt(np.bincount(part, weight ** 2, len(parts) - 1))
            some = np.flatnonzero(np.isin(part, part[known]) & known)
            first = np.searchsorted(part[some], np.arange(len(parts)))
            dots = sums_by_text(weight[some, None] * self.vectors[place[some]], first) / np.maximum(length, 1e-9)[:, None]
            owner = np.searchsorted(bounds, parts[:-1], "right") - 1
            for row in np.flatnonzero(dots.max(axis=1, initial=0) > 0.3):
                if dots[row].max() <= cosine[owner[row]]:
                    continue
                part_text = plain(data[parts[row]:parts[row + 1]].tobytes())
                for k in np.argsort(-dots[row], kind="stable"):
                    if dots[row, k] <= max(0.3, cosine[owner[row]]):
                        break
                    if all(f" {x.strip()} " in part_text for x in self.templates[k].needs) and not any(x in part_text for x in self.templates[k].lacks):
                        template[owner[row]], cosine[owner[row]] = k, dots[row, k]
                        break
        return template, cosine


def fit_notices(files: DataFrame, text: str = "text", templates: list[Template] = TEMPLATES) -> Notices:
    """Weigh the templates' words by their document frequency in all ``files``."""
    data, bounds = next(chunks(pa.array([t.text for t in templates])))
    found = find_words(data, bounds, ALPHABET)
    words, column = np.unique(found.hashes, return_inverse=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(words), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                own = find_words(*chunk, ALPHABET)
                place = np.minimum(np.searchsorted(words, own.hashes), len(words) - 1)
                known = words[place] == own.hashes
                pairs = np.unique(own.owner()[known] * len(words) + place[known])
                seen += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(seen)], ["word", "n"])

    counts = dict(files.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    total = files.count()
    df = np.array([counts.get(k, 0) for k in range(len(words))])
    idf = np.log((total + 1) / (df + 1)) + 1
    vectors = np.zeros((len(words), len(templates)))
    np.add.at(vectors, (column, found.owner()), idf[column])
    return Notices(templates, words, idf, vectors / np.linalg.norm(vectors, axis=0), float(np.log(total + 1) + 1))


def own_license(text: Column, notices: Notices) -> Column:
    """The template nearest to any part of a text: (license, similarity)."""

    @F.arrow_udf("struct<license:string,similarity:double>")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([t.name for t in notices.templates])
        for texts in batches:
            found = [notices.best(*c) for c in chunks(texts)]
            template, cosine = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0))
            yield pa.StructArray.from_arrays([names.take(pa.array(template)), pa.array(cosine)], ["license", "similarity"])

    return match(text)


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add the licence of every file: ``license``, ``similarity`` and ``license_from``.

    A file has the licence whose notice in it reaches a cosine of ``threshold``
    (``license_from`` is 'file').  Otherwise it inherits from the nearest folder
    above it with a licence file (LICENSE or COPYING, or a NOTICE with a licence);
    ``license_from`` is then that folder, '' for the top.  A licence file of an unknown
    licence ends the search: the files below it have no licence, but their
    ``license_from``.  Files without either, with a NULL path or text too, have NULLs.  The names get underscores where
    ``files`` has such columns.
    """
    notices = fit_notices(files, text)
    own, folder, name = (free_name(files, x) for x in ("own", "folder", "file_name"))
    scanned = (files.withColumn(own, own_license(F.col(text), notices))
               .withColumn(own, F.when(F.col(own).similarity >= threshold, F.col(own)))
               .withColumn(folder, F.regexp_replace(F.regexp_extract(path, r"^(.*/)?[^/]*$", 1), "/$", ""))
               .withColumn(name, F.regexp_extract(path, r"([^/]*)$", 1)))
    holders = (scanned.filter(F.col(name).rlike(LICENSE_FILE) & (F.col(own).isNotNull() | ~F.col(name).rlike(NOTICE_FILE)))
               .groupBy(F.col(folder).alias("above")).agg(F.max(F.struct(f"{own}.similarity", f"{own}.license")).alias("best")))
    holders = bounded_broadcast(stored(holders, "licensed-folders"))
    parts = F.split("folder", "/")
    depth = F.explode(F.sequence(F.lit(0), F.when(F.col("folder") == "", 0).otherwise(F.size(parts))))
    inherited = (files.select(F.regexp_replace(F.regexp_extract(path, r"^(.*/)?[^/]*$", 1), "/$", "").alias("folder"))
                 .filter(F.col("folder").isNotNull()).distinct()
                 .select("folder", depth.alias("depth"))
                 .withColumn("above", F.array_join(F.slice(F.split("folder", "/"), F.lit(1), F.col("depth")), "/"))
                 .join(holders, "above")
                 .groupBy("folder").agg(F.max(F.struct("depth", "above", "best")).alias("near"))
                 .select(F.col("folder").alias(f"{folder}_"), F.col("near").alias(free_name(files, "near"))))
    near = inherited.columns[1]
    inherited = bounded_broadcast(stored(inherited, "folder-licences"))
    either = lambda field, other: F.coalesce(F.col(f"{own}.{field}"), other)
    return scanned.join(inherited, F.col(folder) == F.col(f"{folder}_"), "left").select(
        *(F.col(f"`{c}`") for c in files.columns),
        either("license", F.col(f"{near}.best.license")).alias(free_name(files, "license")),
        either("similarity", F.col(f"{near}.best.similarity")).alias(free_name(files, "similarity")),
        F.when(F.col(own).isNotNull(), "file").otherwise(F.col(f"{near}.above")).alias(free_name(files, "license_from")))
