"""Templates for the standard text and notices of common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license pattern in `template_automaton` markup and the label assigned to its matches."""

    name: str
    label: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _variable(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_COPYRIGHT_HOLDER = _variable("holder", ".+")
_WORK = _variable("work", ".{1,6}")
_SOFTWARE = _variable("work", "software|materials|work")
_GRANTED_UNDER = (
    f"{_variable('verb', 'licensed|released|distributed|published|available')} under "
    f"{_optional('the terms of')} {_optional(_variable('article', 'the|a'))}"
)
_VERSION = _optional(
    _optional("version") + _variable("version", "1|2|3|1.0|2.0|2.1|2.5|3.0|4.0|v2|v3")
)

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this
    {_SOFTWARE} and associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE}
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons
    to whom the {_SOFTWARE} is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the {_SOFTWARE}.
    THE {_SOFTWARE} IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
    PURPOSE AND {_variable("spelling", "NONINFRINGEMENT|NON-INFRINGEMENT")}. IN NO EVENT SHALL
    {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_SOFTWARE} OR THE
    USE OR OTHER DEALINGS IN THE {_SOFTWARE}.
"""
_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
"""
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_optional("1.")} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
    {_optional("3.")} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS"'
_APACHE_HEADER = f"""
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use {_WORK} except
    in compliance with the License. {_optional("You may obtain a copy of the License at")}
"""
_MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Patterns for GNU license variants and Creative Commons conditions, keyed by label or label part.
_GNU_VARIANTS = {
    "gpl": "",
    "lgpl": _variable("variant", "Lesser|Library"),
    "agpl": "Affero",
}
_CC_CONDITIONS = {
    "by": "BY|Attribution",
    "nc": "NC|NonCommercial|Non-Commercial",
    "nd": "ND|NoDerivatives|NoDerivs|No Derivatives",
    "sa": "SA|ShareAlike|Share Alike",
}
_CC_LABELS = ("cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd")

# SPDX identifiers, keyed by label.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache": "Apache-2.0",
    "gpl": "GPL-2.0|GPL-3.0",
    "lgpl": "LGPL-2.1|LGPL-3.0",
    "agpl": "AGPL-3.0",
    "mpl": "MPL-2.0",
    "isc": "ISC",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
}


def _build_gnu_header_template(label: str) -> LicenseTemplate:
    markup = f"""
        is free software: you can redistribute it and/or modify it under the terms of the GNU
        {_GNU_VARIANTS[label]} General Public License {_VERSION} as published by the Free Software
        Foundation
    """
    return LicenseTemplate(f"{label} header", label, markup)


def _build_cc_notice_template(label: str) -> LicenseTemplate:
    conditions = (
        _variable(part, _CC_CONDITIONS[part]) for part in label.split("-")[1:]
    )
    family = _variable("family", "CC|Creative Commons")
    markup = f"{_GRANTED_UNDER} {family} {' '.join(conditions)} {_VERSION}"
    return LicenseTemplate(f"{label} notice", label, markup)


# Name-only templates for the three most common licenses.
NAME_TEMPLATES = (
    LicenseTemplate("mit name", "mit", "MIT License"),
    LicenseTemplate("apache name", "apache", "Apache License"),
    LicenseTemplate("gpl name", "gpl", "General Public License"),
)

TEMPLATES = (
    *NAME_TEMPLATES,
    LicenseTemplate("mit text", "mit", _MIT),
    LicenseTemplate("isc text", "isc", _ISC),
    LicenseTemplate(
        "bsd-2-clause text", "bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER
    ),
    LicenseTemplate(
        "bsd-3-clause text",
        "bsd-3-clause",
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    LicenseTemplate("unlicense text", "unlicense", _UNLICENSE),
    LicenseTemplate("apache header", "apache", _APACHE_HEADER),
    LicenseTemplate("mpl header", "mpl", _MPL_HEADER),
    *map(_build_gnu_header_template, _GNU_VARIANTS),
    LicenseTemplate("mit notice", "mit", f"{_GRANTED_UNDER} MIT License"),
    LicenseTemplate(
        "apache notice", "apache", f"{_GRANTED_UNDER} Apache License {_VERSION}"
    ),
    *(
        LicenseTemplate(
            f"{label} notice",
            label,
            f"{_GRANTED_UNDER} {_optional('GNU')} {variant} General Public License {_VERSION}",
        )
        for label, variant in _GNU_VARIANTS.items()
    ),
    *map(_build_cc_notice_template, _CC_LABELS),
    LicenseTemplate("cc0 notice", "cc0", f"{_GRANTED_UNDER} CC0 {_VERSION}"),
    LicenseTemplate("reservation", "all-rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(
            f"{label} tag", label, f"SPDX-License-Identifier: {_variable('id', ids)}"
        )
        for label, ids in _SPDX_IDENTIFIERS.items()
    ),
)
