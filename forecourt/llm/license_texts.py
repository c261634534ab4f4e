"""Templates for the license scanner: public license texts, standard headers and license name variants."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_NAMES = {
    "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License",
    "AGPL": "GNU Affero General Public License",
}
_GNU_LICENSES = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _build_templates() -> dict[str, list[str]]:
    templates = {
        "MIT": [_MIT, "the MIT License", "licensed under MIT", "License: MIT"],
        "ISC": [_ISC, "the ISC License"],
        "BSD-2-Clause": [_BSD_TWO_CLAUSES, "BSD 2-Clause License"],
        "BSD-3-Clause": [
            f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
            "BSD 3-Clause License",
        ],
        "Apache-2.0": [
            _APACHE_HEADER,
            "Apache License, Version 2.0",
            "Apache 2.0 License",
            "under Apache 2.0",
        ],
        "MPL-2.0": [_MPL_HEADER, "Mozilla Public License, Version 2.0"],
        "Unlicense": [_UNLICENSE],
        "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0", "Creative Commons Zero"],
    }
    for spdx in _GNU_LICENSES:
        family, version = spdx.split("-")
        name = _GNU_NAMES[family]
        header = _GNU_HEADER.format(name=name, version=version)
        templates[spdx] = [
            header,
            f"{name}, version {version}",
            f"under the {spdx}",
            f"licensed under {spdx}",
        ]
    for terms in _CC_LICENSES:
        name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            spdx, short_name = f"CC-{terms}-{version}", f"CC {terms} {version}"
            templates[spdx] = [
                f"Creative Commons {name} {version}",
                f"under {short_name}",
                f"License: {short_name}",
            ]
    with_spdx_tags = {
        spdx: [*texts, f"SPDX-License-Identifier: {spdx}"]
        for spdx, texts in templates.items()
    }
    return {**with_spdx_tags, "All-Rights-Reserved": ["All rights reserved"]}


# Template texts for each license, keyed by SPDX identifier where one exists.
TEMPLATES = _build_templates()

# Keywords that are rare outside legal notices. The search for a template is anchored on the first
# keyword in this list that the template contains.
CUE_WORDS = "license licensed permission redistribution unencumbered commons reserved apache cc gpl lgpl agpl".split()

# Words that change a license's terms or identity when added or removed.
DECISIVE_WORDS = frozenset(
    "not no non nor never only except unless without prohibited commercial noncommercial lesser affero library "
    "nc nd sa sharealike noderivatives".split()
)
