"""The five-song data set: an artist without songs, two albums sharing a name, a rank above
100, an unenriched song and zero counts."""

ARTISTS = [(1, "Ann"), (2, "Bob"), (3, "Cy"), (4, "Dee")]
ALBUMS = [(1, "a1", "Hits"), (2, "a2", "Hits"), (3, "a3", "Solo")]
SONGS = [(1, 1, "One", 1, "t1", 90, 200000, 1, 0, 2025),
         (2, 4, "Two", 1, "t2", 70, 180000, 1, 1, 2020),
         (3, 2, "Three", 2, "t3", 80, 160000, 2, 0, 1994),
         (4, 101, "Four", 2, "t4", 50, 220000, 3, 1, 1999),
         (5, 3, "Five", 3, None, None, None, None, None, None)]
STATS = [(1, 1, 10, 200), (2, 1, 100, 20000), (3, 2, 1000, 2000000), (4, 2, 0, 0)]


def tables(spark):
    from chartlab import schemas
    return (spark.createDataFrame(ARTISTS, schemas.ARTISTS), spark.createDataFrame(ALBUMS, schemas.ALBUMS),
            spark.createDataFrame(SONGS, schemas.SONGS), spark.createDataFrame(STATS, schemas.LASTFM_TRACK_STATS))
