"""Text templates used to train the license classifier and confirm its predictions."""

# Standard notices and characteristic sentences of public licenses, by family.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files.",
        "Released under the MIT License.",
        "MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "CC0 1.0 Universal Public Domain Dedication.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Interchangeable prefixes and suffixes for notices that name their license.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "This project is licensed under",
    "Distributed under the terms of",
    "The content is available under",
)
NOTICE_SUFFIXES = (
    "",
    "version 2",
    "version 3",
    "or any later version",
    "see the license file",
)

# Synthetic notices for licenses outside these families; each {} is filled with random words.
OTHER_NOTICES = (
    "Licensed under the {} License.",
    "Licensed under the {} Public License.",
    "Licensed under a {} licence.",
    "Use is subject to the {} end user license agreement.",
    "SPDX-License-Identifier: {}",
)

# Synthetic non-license text that shares vocabulary with notices.
HARD_NEGATIVES = (
    "You need a license to drive a bus, and the general public may apply for one.",
    "She studied at MIT and was released from her contract last year.",
    "The Apache lived under the open sky long before the first version of this map.",
    "All seats are reserved, and all passengers have the same rights.",
    "This work is hard, but it is free of charge to any person in the program.",
    "The restaurant is licensed to serve wine under the trees.",
    "Install version 2.0 of the software, or copy the files with or without the documentation.",
    "The commons were in the public eye, and the foundation gave its permission.",
)
