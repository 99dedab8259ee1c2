"""DataFrame operators of the station model.

* ``cleaning``   raw feed to typed rows, dimensions and facts;
* ``conflicts``  descriptions and readings that break a key;
* ``quality``    repeat, rejection and lateness measures of the feed;
* ``validation`` key, type, length and range rules, reported as rows;
* ``documents``  JSON reading documents and the relational-to-document migration;
* ``analysis``   time-series and coverage questions;
* ``outliers``   station-month statistics and outlier flags;
* ``curation`` readings corrected, judged and filled;
* ``climate``  unusual spells and monthly bulletins;
* ``neighbours`` stations compared with those around them;
* ``keys``       surrogate keys.
"""
