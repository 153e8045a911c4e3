"""Texts of well-known licences and licence notices, by SPDX identifier.

Long licences lie in ``license_data``, one file for each, named by its identifier.
"""

import re
from importlib.resources import files

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_DISCLAIMERS = (_BSD_DISCLAIMER, _BSD_DISCLAIMER.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"))
_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

{_AS_IS} IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

#: Headings that short licences go by; each also stands without one.
HEADINGS = {
    "MIT": ("MIT License", "", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT", "Expat License", "License: MIT", "License"),
    "ISC": ("", "ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "ISC", "License"),
    "BSD-2-Clause": ("", "BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License",
                     "BSD 2-Clause \"Simplified\" License", "FreeBSD License", "BSD License", "The BSD License", "License"),
    "BSD-3-Clause": ("", "BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "Modified BSD License",
                     "BSD 3-Clause \"New\" or \"Revised\" License", "BSD License", "The BSD License", "License"),
}
#: Where the publisher of the GNU licences has lived; copies of one licence differ in it.
_ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301, USA",
              "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
              "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>")
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,\s+MA\s+02110-1301,?\s+USA")


def _headed(license_id: str, *texts: str) -> list[tuple[str, str]]:
    return [(license_id, f"{heading}\n\n{text}".strip()) for text in texts for heading in HEADINGS[license_id]]


def _long_texts() -> list[tuple[str, str]]:
    """Every long licence: whole, without its advice on how to apply it, and without what its publisher says around it."""
    found = []
    for file in sorted(files(__package__).joinpath("license_data").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        forms = [text]
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:
            forms += [terms, terms + end]
        framed = re.split(r"(?m)^={20,}$", text)
        if len(framed) > 2:
            forms += [framed[1], framed[0].partition("\n")[0] + "\n" + framed[1]]
        if "Statement of Purpose" in text:
            purpose = text[text.index("Statement of Purpose"):]
            forms += [purpose, "CC0 1.0 Universal\n" + purpose]
        if _ADDRESS.search(text):
            forms = [_ADDRESS.sub(address, form) for form in forms for address in _ADDRESSES]
        found += [(file.name.removesuffix(".txt"), form) for form in forms]
    return found


#: (SPDX identifier, text); an identifier may have several texts.
LICENSE_TEXTS = [
    *_headed("MIT", _MIT),
    *_headed("ISC", _ISC, _ISC.replace("and/or distribute", "and distribute")),
    *_headed("BSD-2-Clause", *(f"{_BSD_CONDITIONS}\n{d}" for d in _BSD_DISCLAIMERS)),
    *_headed("BSD-3-Clause", *(f"{_BSD_CONDITIONS}\n{_BSD_NAMES}\n{d}" for d in _BSD_DISCLAIMERS)),
    *_long_texts(),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]
