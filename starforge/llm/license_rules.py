"""Licence sentences by identifier, and the order in which they make up each licence.

Sentences are written as :func:`starforge.llm.licenses.normalise` leaves them: lower-case words
without punctuation. ``*`` stands for any words.
"""

SENTENCES = {
    "apache-2.0-ref": ["licensed under the apache license version 2 0", "licensed under the apache license version 2 0 the license", "spdx license identifier apache 2 0"],
    "apache-2.0-comply": ["you may not use this file except in compliance with the license"],
    "apache-2.0-copy": ["you may obtain a copy of the license at *"],
    "apache-2.0-as-is": ["unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"],
    "mit-ref": ["licensed under the mit license", "licensed under the terms of the mit license", "spdx license identifier mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction *"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "mit-as-is": ["the software is provided as is without warranty of any kind express or implied *"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted *"],
    "isc-as-is": ["the software is provided as is and the author disclaims all warranties *"],
    "gpl-1-ref": ["licensed under the gnu general public license", "licensed under the gpl"],
    "gpl-2-ref": ["licensed under the gnu general public license version 2", "licensed under the gnu gpl version 2", "spdx license identifier gpl 2 0 only"],
    "gpl-3-ref": ["licensed under the gnu general public license version 3", "licensed under the gnu gpl version 3", "spdx license identifier gpl 3 0 only"],
    "lgpl-2.1-ref": ["licensed under the gnu lesser general public license version 2 1", "spdx license identifier lgpl 2 1 only"],
    "lgpl-3-ref": ["licensed under the gnu lesser general public license version 3", "spdx license identifier lgpl 3 0 only"],
    "agpl-3-ref": ["licensed under the gnu affero general public license version 3", "spdx license identifier agpl 3 0 only"],
    "gpl-free": ["this program is free software", "this library is free software"],
    "gpl-2-later": ["you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"],
    "gpl-3-later": ["you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "lgpl-2.1-later": ["you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"],
    "lgpl-3-later": ["you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "agpl-3-later": ["you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "bsd-ref": ["licensed under the bsd license", "licensed under a bsd style license"],
    "bsd-3-ref": ["licensed under the bsd 3 clause license", "licensed under the 3 clause bsd license", "spdx license identifier bsd 3 clause"],
    "bsd-2-ref": ["licensed under the bsd 2 clause license", "licensed under the 2 clause bsd license", "spdx license identifier bsd 2 clause"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-endorse": ["neither the name of * may be used to endorse or promote products derived from this software without specific prior written permission"],
    "mpl-2-ref": ["licensed under the mozilla public license version 2 0", "this source code form is subject to the terms of the mozilla public license v 2 0", "spdx license identifier mpl 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "cc0-ref": ["licensed under cc0", "licensed under cc0 1 0", "licensed under the creative commons zero license"],
    "cc-by-ref": ["licensed under cc by 4 0", "licensed under a creative commons attribution 4 0 international license", "licensed under the creative commons attribution 4 0 international license"],
    "cc-by-sa-ref": ["licensed under cc by sa 4 0", "licensed under a creative commons attribution sharealike 4 0 international license"],
    "cc-by-nc-ref": ["licensed under cc by nc 4 0", "licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc-by-nd-ref": ["licensed under cc by nd 4 0", "licensed under a creative commons attribution noderivatives 4 0 international license"],
    "cc-by-nc-sa-ref": ["licensed under cc by nc sa 4 0", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license"],
    "all-rights-reserved": ["all rights reserved"],
}

#: Tried in this order where sentences stand next to each other; the first that fits wins.
RULES = [
    ("Apache-2.0", ["apache-2.0-ref", "apache-2.0-comply", "apache-2.0-copy", "apache-2.0-as-is"]),
    ("Apache-2.0", ["apache-2.0-ref"]),
    ("MIT", ["mit-ref", "mit-grant", "mit-notice", "mit-as-is"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("MIT", ["mit-ref"]),
    ("ISC", ["isc-grant", "isc-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-3-ref"]),
    ("BSD-2-Clause", ["bsd-2-ref"]),
    ("BSD", ["bsd-ref"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-2-later"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3-later"]),
    ("LGPL-2.1-or-later", ["gpl-free", "lgpl-2.1-later"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl-3-later"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl-3-later"]),
    ("GPL-2.0", ["gpl-2-ref"]),
    ("GPL-3.0", ["gpl-3-ref"]),
    ("GPL", ["gpl-1-ref"]),
    ("LGPL-2.1", ["lgpl-2.1-ref"]),
    ("LGPL-3.0", ["lgpl-3-ref"]),
    ("AGPL-3.0", ["agpl-3-ref"]),
    ("MPL-2.0", ["mpl-2-ref"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-ref"]),
    ("CC-BY-4.0", ["cc-by-ref"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-ref"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-ref"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-ref"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-ref"]),
    ("proprietary", ["all-rights-reserved"]),
]

#: Names of licences that people cite, as patterns over normalised words, each with the versions it has. Longer names come first.
FAMILIES = [
    ("AGPL", r"(?:gnu )?(?:affero general public|agpl)", ["3.0"]),
    ("LGPL", r"(?:gnu )?(?:(?:lesser|library) general public|lgpl)", ["2.0", "2.1", "3.0"]),
    ("GPL", r"(?:gnu )?(?:general public|gpl)", ["1.0", "2.0", "3.0"]),
    ("Apache", r"(?:apache(?: software)?|asl)", ["1.1", "2.0"]),
    ("MPL", r"(?:mozilla public|mpl)", ["1.1", "2.0"]),
    ("EPL", r"(?:eclipse public|epl)", ["1.0", "2.0"]),
    ("BSL", r"boost software", ["1.0"]),
    ("BSD-3-Clause", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)", []),
    ("BSD-2-Clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)", []),
    ("BSD", r"bsd(?: style)?", []),
    ("MIT", r"(?:mit|expat)", []),
    ("ISC", r"isc", []),
    ("Zlib", r"zlib", []),
    ("Unlicense", r"unlicense", []),
    ("CC0-1.0", r"(?:cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?", []),
]
CREATIVE_COMMONS = (
    r"(?:cc|creative commons) (?:by|attribution)(?P<nc> nc| non ?commercial)?(?:(?P<sa> sa| share ?alike)|(?P<nd> nd| no ?deriv\w*))?"
)
COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

#: What people call the work that a notice stands in.
WORKS = (
    "app application article book code content contents data database dataset document documentation file files image images library "
    "material materials module package page plugin program project repository site software source text tool website work"
)
#: Words before a grant that make it a remark on licences, and not a notice.
REMARKS = "if when whether not never was were been may might could would should many most some other another unless"
