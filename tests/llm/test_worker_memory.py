from castlake.llm.worker_memory import one_by_one


def test_batches_come_one_after_another_unchanged():
    read = []

    def batches():
        for i in range(3):
            read.append(i)
            yield [i]

    for i, batch in enumerate(one_by_one(batches())):
        assert batch == [i] and read == list(range(i + 1))
    assert i == 2 and list(one_by_one(iter([]))) == []
