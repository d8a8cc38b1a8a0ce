"""The wordings by which texts state a license: full texts, file headers and short notices.

Each template is (SPDX identifier, wording, name). A notice must hold the name
unchanged, since one other word there ("BSD" for "MIT") means another license;
full texts and headers have an empty name. The texts serve to recognise a
license, not to grant one: AGPL-3.0.txt follows the GPL's wording in part.
"""

from __future__ import annotations

from pathlib import Path

Template = tuple[str, str, str]

_GNU = (
    "{kind} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation{either} "
    "version {version} of the License, or (at your option) any later version. {kind} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
)
_GNU_NAMES = {
    "GPL": ("General Public License", ("1", "2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at '
     'http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
     "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License. '
     'You may obtain a copy of the License at http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, '
     "either express or implied. See the License for the specific language governing rights and limitations under the License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, "
     "and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 or any later version published by the "
     "Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."),
    ("GFDL-1.2", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.2 or any later version published by the "
     "Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    *((f"{short}-{v if '.' in v else v + '.0'}", _GNU.format(kind=kind, name=name, version=v, colon=":" if v == "3" else ";", either=", either" if v == "3" else ";" if v == "1" else "; either"))
      for short, (name, versions) in _GNU_NAMES.items() for v in versions for kind in ("This program", "This library")),
]

# Names as short notices give them. A version that a text leaves out is the one in common use.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "0BSD License", "Zero-Clause BSD"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0 License", "Apache License v2.0", "Apache License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause License", "BSD-style license", "BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0", "Creative Commons Zero"],
    "CDDL-1.0": ["Common Development and Distribution License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0"],
    "EUPL-1.2": ["European Union Public Licence", "EUPL", "EUPL 1.2"],
    "ISC": ["ISC License", "ISC"],
    "MIT": ["MIT License", "MIT"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "Mozilla Public License"],
    "MS-PL": ["Microsoft Public License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "SIL Open Font License"],
    "PSF-2.0": ["Python Software Foundation License", "PSF License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
for _short, (_name, _) in _GNU_NAMES.items():
    for _v in {"GPL": ("1", "2", "3"), "LGPL": ("2", "2.1", "3"), "AGPL": ("3",)}[_short]:
        _full = _v if "." in _v else _v + ".0"
        _forms = [f"GNU {_name}{s}{_v}" for s in (", version ", " v", " ")] + [f"{g}{_short}{s}{w}" for g in ("GNU ", "") for s in ("v", " v", " ", "-") for w in dict.fromkeys((_v, _full))]
        NAMES[f"{_short}-{_full}"] = _forms + ([f"GNU {_name} version {_full}"] if _full != _v else [])
    NAMES[{"GPL": "GPL-1.0-or-later", "LGPL": "LGPL-2.0-or-later", "AGPL": "AGPL-3.0"}[_short]] = [*NAMES.get("AGPL-3.0", []) * (_short == "AGPL"), f"GNU {_name}", f"GNU {_short}", _short]
for _code, _words in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _kind = "International" if _v == "4.0" else "Unported" if _v == "3.0" else "Generic"
        NAMES[f"CC-{_code}-{_v}"] = [f"CC {_code} {_v}", f"CC-{_code} {_v}", f"CC-{_code}-{_v}", f"Creative Commons {_words} {_v}", f"Creative Commons {_words} {_v} {_kind} License"]

PHRASES = (
    "Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under a {}", "This work is licensed under the {}", "Distributed under the terms of the {}",
    "Available under the {}", "This file is subject to the terms of the {}", "Use of this source code is governed by a {}",
)
OTHERS = [
    ("all-rights-reserved", "All rights reserved.", "All rights reserved."),
    ("public-domain", "This work is in the public domain.", "in the public domain"),
    ("public-domain", "Released into the public domain.", "into the public domain"),
    ("MIT OR Apache-2.0", "Licensed under either of Apache License, Version 2.0 or MIT license at your option.", "MIT license"),
    ("MIT OR Apache-2.0", "Licensed under the MIT License or the Apache License, Version 2.0.", "MIT License or the Apache License, Version 2.0"),
    ("MIT OR Apache-2.0", "Licensed under the Apache License, Version 2.0 or the MIT License.", "Apache License, Version 2.0 or the MIT License"),
    ("MIT OR Apache-2.0", "SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
]


def license_templates() -> list[Template]:
    """Every template. The full texts lie beside this file, one per license."""
    texts = [(p.name.removesuffix(".txt"), p.read_text(encoding="utf-8"), "") for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]
    short = [(spdx, phrase.format(name), name) for spdx, names in NAMES.items() for name in names for phrase in PHRASES]
    tags = [(spdx, f"SPDX-License-Identifier: {spdx}{more}", f"{spdx}{more}") for spdx in sorted({*NAMES, *(t[0] for t in texts)}) for more in ("", "-only", "-or-later") if not more or "GPL-" in spdx and "or-later" not in spdx and spdx + more not in NAMES]
    return [*texts, *((spdx, text, "") for spdx, text in HEADERS), *short, *tags, *OTHERS]
