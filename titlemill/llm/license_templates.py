"""Standard texts and short notices of common licenses, named by SPDX identifier where one exists.

Square brackets mark required keywords, which distinguish similar licenses and must all match.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license's text or notice."""

    license: str
    text: str


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_GNU_LICENSES = {
    "GPL-2.0": ("[GNU] General", "2"),
    "GPL-3.0": ("[GNU] General", "3"),
    "LGPL-2.1": ("[GNU Lesser] General", "2.1"),
    "LGPL-3.0": ("[GNU Lesser] General", "3"),
    "AGPL-3.0": ("[GNU Affero] General", "3"),
}
_GNU_NOTICES = (
    "licensed under the {name} Public License, version [{version}]",
    "This work is licensed under the {name} Public License, version [{version}]",
    """is free software: you can redistribute it and/or modify it under the terms of the {name} Public License as
    published by the Free Software Foundation, either version [{version}] of the License, or (at your option) any later
    version.""",
)

_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = (
    "Licensed under [CC {code} 4.0]",
    "This work is licensed under a [Creative Commons {name} 4.0] International License",
)

TEMPLATES = (
    Template("All-rights-reserved", "[All rights reserved]"),
    Template("Apache-2.0", "Licensed under the [Apache] License, Version [2.0]"),
    Template(
        "Apache-2.0",
        """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template(
        "BSD-3-Clause",
        f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to
        [endorse or promote] products derived from this software without specific prior written permission.""",
    ),
    Template(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template("MIT", "Released under the [MIT] License"),
    Template("MIT", "Licensed under the [MIT] License"),
    Template(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    Template(
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "Unlicense",
        """This is free and [unencumbered] software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
    *(
        Template(spdx, notice.format(name=name, version=version))
        for spdx, (name, version) in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(f"CC-{code}-4.0", notice.format(code=code, name=name))
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
)
