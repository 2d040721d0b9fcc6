"""Statements, notices and openings of public licences, by name.

A plain name is that of a one-line statement; "notice" stands for what a source
file or a short licence says, and "text" for how a long licence begins.
"""

from __future__ import annotations

# Versions of a licence are told apart only if each has the same forms as the others.
_LEADS = [f"{verb} under the" for verb in ("This work is licensed", "licensed", "released", "distributed", "available",
                                           "published", "provided")]
_COMMONS_LEADS = ["This work is licensed under a", "licensed under", "licensed under a", "licensed under the",
                  "released under", "available under"]


def _versions(prefix: str, versions: dict[str, str], *forms: str) -> dict[str, list[str]]:
    return {f"{prefix}-{name}": [form.format(said) for form in forms] for name, said in versions.items()}


_LICENSES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "BSD": ["BSD License"], "Zlib": ["zlib License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "GPL": ["GNU General Public License"], "LGPL": ["GNU Lesser General Public License"],
    "AGPL": ["GNU Affero General Public License"],
    **_versions("Apache", {"1.1": "1.1", "2.0": "2.0"}, "Apache License, Version {}", "Apache License {}", "Apache {} License"),
    **_versions("GPL", {"1.0": "1", "2.0": "2", "3.0": "3"}, "GNU General Public License, version {}",
                "GNU General Public License v{}", "GNU GPL version {}", "GNU GPL v{}", "GNU GPLv{}"),
    **_versions("LGPL", {"2.1": "2.1", "3.0": "3"}, "GNU Lesser General Public License, version {}",
                "GNU Lesser General Public License v{}", "GNU LGPL version {}", "GNU LGPL v{}", "GNU LGPLv{}"),
    **_versions("LGPL", {"2.0": "2"}, "GNU Library General Public License, version {}",
                "GNU Library General Public License v{}"),
    **_versions("AGPL", {"3.0": "3"}, "GNU Affero General Public License, version {}",
                "GNU Affero General Public License v{}", "GNU AGPL version {}", "GNU AGPL v{}", "GNU AGPLv{}"),
    **_versions("GFDL", {v: v for v in ("1.1", "1.2", "1.3")}, "GNU Free Documentation License, Version {}"),
    **_versions("MPL", {"1.1": "1.1", "2.0": "2.0"}, "Mozilla Public License, Version {}", "Mozilla Public License {}",
                "Mozilla Public License, v. {}", "MPL {}"),
    **_versions("EPL", {"1.0": "1.0", "2.0": "2.0"}, "Eclipse Public License, Version {}", "Eclipse Public License {}",
                "Eclipse Public License v{}"),
    **_versions("CDDL", {"1.0": "1.0", "1.1": "1.1"}, "Common Development and Distribution License, Version {}",
                "Common Development and Distribution License {}"),
    **_versions("EUPL", {"1.1": "1.1", "1.2": "1.2"}, "European Union Public Licence, Version {}", "EUPL {}"),
    **_versions("BSL", {"1.0": "1.0"}, "Boost Software License, Version {}", "Boost Software License {}"),
    **_versions("Artistic", {"1.0": "1.0", "2.0": "2.0"}, "Artistic License, Version {}", "Artistic License {}"),
    **_versions("OFL", {"1.1": "1.1"}, "SIL Open Font License, Version {}", "SIL Open Font License {}"),
    **_versions("ODbL", {"1.0": "1.0"}, "Open Database License, Version {}", "Open Database License v{}"),
}
_COMMONS = {"CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0"]}
for _kind, _said in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    _COMMONS |= _versions(f"CC-{_kind}", {v: v for v in ("1.0", "2.0", "2.5", "3.0", "4.0")}, f"CC {_kind} {{}}",
                          f"CC-{_kind}-{{}}", f"Creative Commons {_said} {{}}")

_GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "as published by the Free Software Foundation")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met")
_BSD_2 = (_BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
          "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
          "this list of conditions and the following disclaimer in the documentation and/or other materials provided "
          "with the distribution.")

_NOTICES = {
    "Apache-2.0 notice": "Unless required by applicable law or agreed to in writing, software distributed under the "
                         "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                         "either express or implied.",
    "BSD notice": _BSD,
    "BSD-2-Clause notice": _BSD_2,
    "BSD-3-Clause notice": _BSD_2 + " 3. Neither the name of the copyright holder nor the names of its contributors may "
                           "be used to endorse or promote products derived from this software without specific prior "
                           "written permission.",
    "GPL notice": _GNU_NOTICE.format("General Public License"),
    "GPL-1.0 notice": _GNU_NOTICE.format("General Public License") + "; either version 1, or (at your option)",
    "GPL-2.0 notice": _GNU_NOTICE.format("General Public License") + "; either version 2 of the License",
    "GPL-3.0 notice": _GNU_NOTICE.format("General Public License") + ", either version 3 of the License",
    "LGPL notice": _GNU_NOTICE.format("Lesser General Public License"),
    "LGPL-2.0 notice": _GNU_NOTICE.format("Library General Public License") + "; either version 2 of the License",
    "LGPL-2.1 notice": _GNU_NOTICE.format("Lesser General Public License") + "; either version 2.1 of the License",
    "LGPL-3.0 notice": _GNU_NOTICE.format("Lesser General Public License") + ", either version 3 of the License",
    "AGPL notice": _GNU_NOTICE.format("Affero General Public License"),
    "AGPL-3.0 notice": _GNU_NOTICE.format("Affero General Public License") + ", either version 3 of the License",
    "MIT notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                  "copies.",
    "0BSD notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                   "fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                      "the MPL was not distributed with this file, You can obtain one at",
    "BSL-1.0 notice": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
                      "the software and accompanying documentation covered by this license (the \"Software\") to use, "
                      "reproduce, display, distribute, execute, and transmit the Software",
    "Zlib notice": "Permission is granted to anyone to use this software for any purpose, including commercial "
                   "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "Unlicense notice": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                        "modify, publish, use, compile, sell, or distribute this software",
    "GFDL notice": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU "
                   "Free Documentation License",
    "GPL-1.0 text": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989 Copyright (C) 1989 Free Software Foundation, Inc.",
    "LGPL-2.0 text": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1991 Free Software "
                     "Foundation, Inc.",
    "GFDL-1.2 text": "GNU Free Documentation License Version 1.2, November 2002 Copyright (C) 2000,2001,2002 Free "
                     "Software Foundation, Inc.",
    "GFDL-1.3 text": "GNU Free Documentation License Version 1.3, 3 November 2008 Copyright (C) 2000, 2001, 2002, 2007, "
                     "2008 Free Software Foundation, Inc.",
    "MPL-1.1 text": "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. \"Commercial Use\" means distribution or "
                    "otherwise making the Covered Code available to a third party.",
    "Artistic-1.0 text": "The \"Artistic License\" Preamble The intent of this document is to state the conditions under "
                         "which a Package may be copied, such that the Copyright Holder maintains some semblance of "
                         "artistic control over the development of the package",
    "CC0-1.0 text": "Creative Commons Legal Code CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES "
                    "NOT PROVIDE LEGAL SERVICES.",
    "GPL-2.0 text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, "
                    "Inc.",
    "GPL-3.0 text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    "LGPL-2.1 text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free "
                     "Software Foundation, Inc.",
    "LGPL-3.0 text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software "
                     "Foundation, Inc.",
    "AGPL-3.0 text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software "
                     "Foundation, Inc.",
    "Apache-2.0 text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR "
                       "USE, REPRODUCTION, AND DISTRIBUTION",
    "MPL-2.0 text": "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or "
                    "legal entity that creates, contributes to the creation of, or owns Covered Software.",
}

TEMPLATES: dict[str, str | list[str]] = {
    **{name: [f"{lead} {said}" for lead in _LEADS for said in names] for name, names in _LICENSES.items()},
    **{name: [f"{lead} {said}" for lead in _COMMONS_LEADS for said in names] for name, names in _COMMONS.items()},
    **_NOTICES,
}
