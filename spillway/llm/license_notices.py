"""Labeled text used to train the license classifier and validate its predictions."""

NONE = "none"
UNKNOWN = "unknown"
RESERVED = "all-rights-reserved"

# Standard notices for each license family, in their official form or as commonly abbreviated.
TEMPLATES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
        "Released under the AGPLv3 license.",
    ),
    RESERVED: (
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Distributed under the terms of the Creative Commons Attribution License.",
        "creativecommons.org/licenses/by/3.0",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Available under CC BY-NC-SA 3.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial-ShareAlike License.",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License.",
        "creativecommons.org/licenses/by-nc/4.0",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "creativecommons.org/licenses/by-nd/4.0",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "creativecommons.org/licenses/by-sa/3.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
        "Distributed under the GNU General Public License.",
        "Released under the GNU GPL.",
        "Licensed under the GPLv3 license.",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# License notices that do not belong to any of the families above.
OTHER_TERMS = (
    "This program is made available under the terms of the Eclipse Public License 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Released under the zlib License.",
    "This work is licensed under the Open Government Licence.",
    "This database is made available under the Open Database License.",
    "This library is free software; you can redistribute it under the terms of the Artistic License.",
    "Permission is granted to copy this document under the terms of the GNU Free Documentation License.",
    "This project is licensed under the Business Source License.",
    "Use of this software is subject to the terms of the end user license agreement.",
    "Licensed under a custom license; see the LICENSE file for details.",
    "Released under the LaTeX Project Public License, version 1.3.",
    "This work is licensed under the Free Art License.",
    "Licensed under the Academic Free License, version 3.0.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: CDDL-1.0",
)

# Synthetic hard negatives: ordinary prose that shares vocabulary with license notices.
ORDINARY_PROSE = (
    "You may not drive without a valid license, and you must renew the license every 4 years.",
    "She is a licensed nurse and will work under the terms of a new contract.",
    "The restaurant lost its liquor license after a public hearing.",
    "He studied at MIT and released his first program in version 2.0.",
    "The library is open to the general public free of charge.",
    "All seats are reserved, and human rights groups have asked for permission to attend.",
    "The Apache helicopter was part of an international project.",
    "A gnu is a large antelope; the lesser kudu is a smaller one.",
    "The House of Commons heard that creative work is the foundation of the economy.",
    "Copy the file to any folder, then modify the source code and read the documentation.",
    "The following conditions are met when the binary is available in the public folder.",
    "The prisoner was released under strict conditions, and the fee was waived.",
    "The author gave a talk about copyright law and the software industry.",
    "The domain name is registered to a person who is dedicated to this work.",
    "The score was 3.0 in the first form and 4.0 in the later version, up by 1.0.",
    "Smoking is strictly prohibited, and parking is permitted only with prior notice.",
    "Wir fahren mit dem Zug, und alle kommen mit.",
    "Tous les enfants ont des droits, dit sa mère.",
    "Todos los días hablan de los derechos humanos.",
)
