"""Templates for common license texts and notices. See ``token_automaton`` for the markup syntax."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labelled pattern for license wording.

    ``kind`` is ``phrase`` for a mention, ``notice`` for a grant, or ``text`` for the full terms.
    """

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*variants: str) -> str:
    alternatives = "|".join(variants)
    return f'<<var;name="wording";match="{alternatives}">>'


_HOLDER = '<<var;name="holder";match=".+">>'
# Only proximity links a copyright line to the terms below it, so the wildcard is bounded. Otherwise
# it would match all text after any earlier "copyright". The line is optional, so the terms still
# match when it exceeds the bound.
_COPYRIGHT = _optional('Copyright <<var;name="copyright";match=".{0,24}">>')
_LICENSE = _one_of("license", "licence")
_GRANT = (
    f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'published', 'available')} "
    f"under {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
)


def _version(major: int, minor: int = 0) -> str:
    minor_markup = str(minor) if minor else _optional("0")
    return f"{_one_of(f'version {major}', f'v{major}', f'v {major}', str(major))} {minor_markup}"


def _gnu_notice(label: str, name: str, major: int, minor: int = 0) -> LicenseTemplate:
    publisher = _optional(
        f"as published by the Free Software Foundation, {_optional('either')}"
    )
    return LicenseTemplate(
        label, "notice", f"GNU {name} {_LICENSE} {publisher} {_version(major, minor)}"
    )


def _creative_commons_notices(
    code: str, terms: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    # The version terminates the list of terms, which distinguishes cc-by-nc from cc-by-nc-sa.
    version = _one_of("1 0", "2 0", "2 5", "3 0", "4 0", "license", "licence")
    return (
        LicenseTemplate(f"cc-{code}", "notice", f"CC {code} {version}"),
        LicenseTemplate(
            f"cc-{code}", "notice", f"Creative Commons Attribution {terms} {version}"
        ),
    )


_NON_COMMERCIAL = _one_of("NonCommercial", "Non-Commercial")
_SHARE_ALIKE = _one_of("ShareAlike", "Share Alike")
_NO_DERIVATIVES = _one_of(
    "NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"
)

PHRASES = (
    LicenseTemplate("cc-by", "phrase", "cc by"),
    LicenseTemplate("gpl", "phrase", "general public license"),
    LicenseTemplate("reserved", "phrase", "all rights reserved"),
)

NOTICES = (
    LicenseTemplate("mit", "notice", f"{_GRANT} MIT {_LICENSE}"),
    LicenseTemplate("isc", "notice", f"{_GRANT} ISC {_LICENSE}"),
    LicenseTemplate("bsd-2-clause", "notice", f"{_GRANT} BSD 2-Clause {_LICENSE}"),
    LicenseTemplate("bsd-3-clause", "notice", f"{_GRANT} BSD 3-Clause {_LICENSE}"),
    LicenseTemplate(
        "apache-2.0", "notice", f"{_GRANT} Apache {_optional(_LICENSE)} {_version(2)}"
    ),
    LicenseTemplate("mpl-2.0", "notice", f"Mozilla Public {_LICENSE} {_version(2)}"),
    LicenseTemplate("cc0-1.0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    LicenseTemplate(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    _gnu_notice("gpl-2.0", "General Public", 2),
    _gnu_notice("gpl-3.0", "General Public", 3),
    _gnu_notice("lgpl-2.1", "Lesser General Public", 2, 1),
    _gnu_notice("lgpl-3.0", "Lesser General Public", 3),
    _gnu_notice("agpl-3.0", "Affero General Public", 3),
    *_creative_commons_notices("by", ""),
    *_creative_commons_notices("by-sa", _SHARE_ALIKE),
    *_creative_commons_notices("by-nd", _NO_DERIVATIVES),
    *_creative_commons_notices("by-nc", _NON_COMMERCIAL),
    *_creative_commons_notices("by-nc-sa", f"{_NON_COMMERCIAL} {_SHARE_ALIKE}"),
    *_creative_commons_notices("by-nc-nd", f"{_NON_COMMERCIAL} {_NO_DERIVATIVES}"),
)

_MIT = f"""
{_optional("MIT License")} {_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
{_optional("ISC License")} {_COPYRIGHT}
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = f"""
{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_optional("1.")} Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer.
{_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""

_BSD_NO_ENDORSEMENT = f"""
{_optional("3.")} Neither the {_one_of("name", "names")} of {_HOLDER} may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""

TEXTS = (
    LicenseTemplate("mit", "text", _MIT),
    LicenseTemplate("isc", "text", _ISC),
    LicenseTemplate("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)

TEMPLATES = (*PHRASES, *NOTICES, *TEXTS)
