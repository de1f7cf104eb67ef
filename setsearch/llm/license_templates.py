"""Templates for common licences, keyed by SPDX id: notices, headers, titles, and the terms of short licences.

Long licences are identified by their title. To compare such files in full, load a folder of full texts, such as the
SPDX list, with ``load_templates_with_full_texts``.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, regexp_replace

# How notices refer to each licence. Here and below, square brackets mark the names: the phrases that distinguish a
# licence from similar ones, and that a passage must match exactly.
_LICENSE_REFERENCES = {
    "MIT": ["the [MIT] License"],
    "ISC": ["the [ISC] License"],
    "Apache-2.0": ["the [Apache] License, Version [2.0]"],
    "BSD-2-Clause": ["the [BSD] [2-Clause] License"],
    "BSD-3-Clause": ["the [BSD] [3-Clause] License"],
    "MPL-1.1": ["the [Mozilla Public License], version [1.1]"],
    "MPL-2.0": ["the [Mozilla Public License], version [2.0]"],
    "GPL-2.0": ["the [GNU General Public License], version [2]", "the [GPLv2]"],
    "GPL-3.0": ["the [GNU General Public License], version [3]", "the [GPLv3]"],
    "LGPL-2.1": ["the GNU [Lesser General Public License], version [2.1]"],
    "LGPL-3.0": ["the GNU [Lesser General Public License], version [3]"],
    "AGPL-3.0": ["the GNU [Affero General Public License], version [3]"],
    "CC0-1.0": ["[CC0] 1.0 Universal"],
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENSE_REFERENCES |= {
    f"CC-{code}-4.0": [
        f"[CC {code} 4.0]",
        f"a Creative Commons [{full_name} 4.0] International License",
    ]
    for code, full_name in _CREATIVE_COMMONS.items()
}
_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# Each GNU licence's name, version and date.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
_GNU_TITLE = "[GNU {0}] [Version {1}], {2}"
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
    [GNU {0}] as published by the Free Software Foundation, either [version {1}] of the License, or (at your option) any
    later version."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    [endorse or promote] products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
    substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
    any way out of the use of this software, even if advised of the possibility of such damage."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE_HEADER = """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]. If a copy of
    the MPL was not distributed with this file, You can obtain one at"""

# "All rights reserved" grants nothing, and often precedes the terms of an actual licence, which takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# A licence is declared, but its name or version matches no template.
UNKNOWN_LICENSE = "LicenseRef-Unknown"

_ANNOTATED_TEMPLATES = [
    *(
        (spdx, notice.format(ref))
        for spdx, refs in _LICENSE_REFERENCES.items()
        for ref in refs
        for notice in _NOTICE_FORMATS
    ),
    *((spdx, f"SPDX-License-Identifier: [{spdx}]") for spdx in _LICENSE_REFERENCES),
    *(
        (spdx, template.format(*fields))
        for spdx, fields in _GNU_LICENSES.items()
        for template in (_GNU_TITLE, _GNU_HEADER)
    ),
    ("MIT", _MIT_GRANT),
    ("ISC", _ISC_GRANT),
    ("Apache-2.0", _APACHE_HEADER),
    (
        "Apache-2.0",
        "[Apache] License Version [2.0], January 2004 http://www.apache.org/licenses/",
    ),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    ("MPL-1.1", "[Mozilla Public License] Version [1.1]"),
    ("MPL-2.0", "[Mozilla Public License] Version [2.0]"),
    ("MPL-2.0", _MPL_HEADER),
    ("CC0-1.0", "[CC0] 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
]
TEMPLATES = [
    (spdx, re.sub(r"[\[\]]", "", template)) for spdx, template in _ANNOTATED_TEMPLATES
]


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates, one per row, with ``license``, ``text`` and ``names`` columns."""
    name_lists = (
        re.findall(r"\[(.+?)]", template) for _, template in _ANNOTATED_TEMPLATES
    )
    rows = [
        {"license": spdx, "text": text, "names": names}
        for (spdx, text), names in zip(TEMPLATES, name_lists, strict=True)
    ]
    row_array = from_json(
        lit(json.dumps(rows)),
        "array<struct<license: string, text: string, names: array<string>>>",
    )
    return spark.range(1, numPartitions=1).select(inline(row_array))


def load_templates_with_full_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default templates plus one full-text template for each file in ``folder``.

    The file name is the licence id: ``GFDL-1.3`` and ``GFDL-1.3.txt`` both map to GFDL-1.3. A matching file must also
    contain the id's name and version, where they appear in the full text. This distinguishes versions that differ by
    only a few words.
    """
    spdx = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    full_texts = spark.read.text(folder, wholetext=True).select(
        spdx.alias("license"), col("value").alias("text")
    )
    return default_templates(spark).unionByName(full_texts, allowMissingColumns=True)
