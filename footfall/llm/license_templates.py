"""Text templates for common licences, keyed by SPDX identifier: standard notices, grants and short declarations."""

# No licence is granted. Reported only when no actual licence matches, since many notices also contain this phrase.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
_APACHE_TITLE = "Apache License Version 2.0, January 2004"

_MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_MOZILLA_TITLE = "Mozilla Public License Version 2.0 1. Definitions"

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _build_declarations(*names: str) -> list[str]:
    return [
        f"{verb} under {name}"
        for name in names
        for verb in ("Licensed", "Released", "Distributed")
    ]


def _build_gnu_templates(kind: str, version: str, date: str) -> list[str]:
    name = f"GNU {kind} Public License, version {version}"
    return [
        _GNU_NOTICE.format(kind=kind, version=version),
        f"{name}, {date}",
        *_build_declarations(f"the {name}"),
    ]


def _build_creative_commons_templates(short_name: str, full_name: str) -> list[str]:
    return [
        f"Creative Commons {full_name} 4.0 International",
        *_build_declarations(f"CC {short_name} 4.0"),
    ]


_LICENSE_TEXTS = {
    "AGPL-3.0": _build_gnu_templates("Affero General", "3", "19 November 2007"),
    "Apache-2.0": [
        _APACHE_NOTICE,
        _APACHE_TITLE,
        *_build_declarations("the Apache License, Version 2.0"),
    ],
    "BSD-2-Clause": [
        f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}",
        *_build_declarations("the BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        *_build_declarations("the BSD 3-Clause License"),
    ],
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC0-1.0": [
        "Creative Commons Legal Code CC0 1.0 Universal",
        *_build_declarations("CC0 1.0"),
    ],
    "GPL-2.0": _build_gnu_templates("General", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("General", "3", "29 June 2007"),
    "ISC": [_ISC, *_build_declarations("the ISC License")],
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3", "29 June 2007"),
    "MIT": [_MIT, *_build_declarations("the MIT License")],
    "MPL-2.0": [
        _MOZILLA_NOTICE,
        _MOZILLA_TITLE,
        *_build_declarations("the Mozilla Public License, Version 2.0"),
    ],
    "Unlicense": [_UNLICENSE],
}

TEMPLATES = {
    **{
        name: [f"SPDX-License-Identifier: {name}", *texts]
        for name, texts in _LICENSE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}
