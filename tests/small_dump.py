"""A synthetic five-product dump, small enough to compute the expected tables and reports by hand."""

PREAMBLE = "# hand-written\nTotal items: 5\n\n"

RECORDS = """\
Id:   0
ASIN: 0000000000
  discontinued product

Id:   1
ASIN: 000000001X
  title: Rivers: A "Field" Guide, 2nd ed.
  group: Book
  salesrank: 500
  similar: 6  0000000002  B000000003  0000000000  ZZZZZZZZZZ  0000000002  SHORT
  categories: 2
   |Books[10]|Nature[11]|General[12]
   |Books[10]|Travel[13]|General[14]
  reviews: total: 12  downloaded: 9  avg rating: 3
    2001-3-7  customer: C1  rating: 5  votes:  10  helpful:   9
    2001-3-7  customer: C2  rating: 2  votes:  10  helpful:   8
    2001-3-9  customer: C3  rating: 4  votes:  10  helpful:   7
    2001-3-9  customer: C4  rating: 1  votes:  30  helpful:   6
    2001-11-20  customer: C5  rating: 5  votes:  10  helpful:   5
    2001-11-20  customer: C5  rating: 5  votes:  10  helpful:   5
    2001-11-20  customer: C6  rating: 3  votes:  10  helpful:   5
    2001-11-20  cutomer: C7  rating: 1  votes:  10  helpful:   5
    2002-1-1  customer: C8  rating: 1  votes:   0  helpful:   0

Id:   2
ASIN: 0000000002
  title: Caf\xe9 Atlas
  group: Book
  salesrank: 20
  similar: 1  000000001X
  categories: 1
   |Books[10]|Travel[13]|General[14]
  reviews: total: 2  downloaded: 2  avg rating: 4
    2003-5-5  customer: C1  rating: 4  votes:   4  helpful:   1
    2003-5-6  customer: C2  rating: 4

Id:   3
ASIN: B000000003
  title: Six Strings
  group: Music
  salesrank: -1
  similar: 0
  categories: 2
   |Music[20]|Artists[21]|Doe, J. [guitar][22]
   |[99]|Music[20]|Doe, J. [guitar][22]
  reviews: total: 1  downloaded: 1  avg rating: 3
    2004-2-29  customer: C1  rating: 3  votes:   0  helpful:   0

Id:   4
ASIN: 0000000004
  title: Caf\xe9 Atlas
  group: Book
  salesrank: 20
  similar: 1  0000000002
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0
"""

SMALL_DUMP = PREAMBLE + RECORDS
